WITH c AS (
  SELECT shard_id, file_name, arrived_at,
         CASE WHEN NOT json_valid(body) THEN 'not valid JSON'
              WHEN json_type(CAST(body AS JSON)) <> 'OBJECT'
                OR NOT list_bool_and(list_transform(json_keys(CAST(body AS JSON)),
                       lambda k: json_type(json_extract(CAST(body AS JSON), '$."' || k || '"')) = 'OBJECT'))
                THEN 'not an object of column objects'
              WHEN NOT list_contains(json_keys(CAST(body AS JSON)), 'listing_id') THEN 'no listing_id column'
         END AS reason
  FROM listing_json
)
SELECT * FROM c WHERE reason IS NOT NULL
