SELECT DISTINCT listing_id,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'laundry'))) > 0, false) AS feature_laundry,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'prewar|pre-war'))) > 0, false) AS feature_prewar,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), '^cats* | cats* |^dogs* | dogs* |^pets*| pets* !no'))) > 0, false) AS feature_petfriendly,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'no fee'))) > 0, false) AS feature_nofee,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'elevator'))) > 0, false) AS feature_elevator,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'wood'))) > 0, false) AS feature_woodenfloor,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'garden|patio'))) > 0, false) AS feature_gardenpatio,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'dishwasher'))) > 0, false) AS feature_dishwasher,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'fitness'))) > 0, false) AS feature_fitness,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'dining'))) > 0, false) AS feature_diningroom,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'pool'))) > 0, false) AS feature_pool,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'garage'))) > 0, false) AS feature_garage,
       coalesce(len(list_filter(features, lambda x: regexp_matches(lower(x), 'doorman'))) > 0, false) AS feature_doorman
FROM listings
