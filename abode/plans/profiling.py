"""Profiling jobs over labelled listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.functions import AMENITY_PATTERNS, CLASSES, interest_code, keyword_flag
from abode.operators.joins import lookup_join
from abode.operators.profile import describe, drift, histogram, rows_at_max, tag_counts, top_k, usual_ranges
from abode.plans.common import distinct_listings, distinct_new_listings, labelled
from abode.session import materialize

NUMERIC = ["price", "bedrooms", "bathrooms", "latitude", "longitude"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _classes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(CLASSES)], "interest_level string, _o int")


def class_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct listings in each class (other labels count in the total)."""
    return class_frequency_of(distinct_listings(spark, root, ["interest_level"]))


def class_frequency_of(d: DataFrame) -> DataFrame:
    """``class_frequency`` over distinct listings ``d``."""
    agg = d.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(F.col("interest_level") == c, 1)).alias(c) for c in CLASSES],
    )
    stacked = agg.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("interest_level"), F.col(c).alias("listings")) for c in CLASSES
    ])).alias("s")).select("_total", "s.*")
    return stacked.select(
        "interest_level", F.col("listings").cast("bigint").alias("listings"),
        F.when(F.col("_total") > 0, F.col("listings") / F.col("_total")).otherwise(F.lit(0.0)).alias("share"),
    )


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric column."""
    return describe(distinct_listings(spark, root, NUMERIC), NUMERIC)


def approx_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate price percentiles over labelled and unlabelled listings
    (rank error well within 0.1%), from a mergeable sketch."""
    prices = distinct_listings(spark, root, ["price"]).select("price").unionByName(
        distinct_new_listings(spark, root, ["price"]).select("price")
    )
    est = prices.agg(F.percentile_approx("price", QUANTILES, 10000).alias("_p"))
    # The list of shares is exploded, so its rows are there even without a price.
    shares = est.select("_p", F.posexplode(F.array(*map(F.lit, QUANTILES))).alias("i", "q"))
    return shares.select("q", F.get("_p", F.col("i")).cast("bigint").alias("price"))


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Listings in ten equal price bins over 0 to 10,000, empty bins kept."""
    return histogram(distinct_listings(spark, root, ["price"]), "price", 0.0, 10000.0, 10)


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each numeric column per class present."""
    return class_means_of(labelled(spark, root, ["bathrooms", "bedrooms", "price", "latitude", "longitude"]))


def class_means_of(lab: DataFrame) -> DataFrame:
    """``class_means`` over labelled distinct listings ``lab``."""
    return lab.groupBy("interest_level").agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.avg(c).alias(f"mean_{c}") for c in ["bathrooms", "bedrooms", "price", "latitude", "longitude"]],
    )


def tag_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each lower-cased amenity tag."""
    return tag_counts(distinct_listings(spark, root, ["features"]))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The thirty most frequent lower-cased tags, ties by tag text."""
    return top_k(tag_counts(distinct_listings(spark, root, ["features"])), 30)


def tag_search(spark: SparkSession, root: str, pattern: str = "doorman") -> DataFrame:
    """Lower-cased tags matching a regular expression, with their counts."""
    return tag_counts(distinct_listings(spark, root, ["features"])).where(F.col("tag").rlike(pattern))


def rows_at_max_price(spark: SparkSession, root: str) -> DataFrame:
    """Listings tied at the highest price, first by listing id marked."""
    d = distinct_listings(spark, root, ["price", "latitude", "longitude"])
    return rows_at_max(d, "price", "listing_id").select("listing_id", "price", "latitude", "longitude", "first")


def flag_rates_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Share of each class's listings whose tags match each amenity pattern."""
    lab = labelled(spark, root, ["features"])
    per = lab.groupBy("interest_level").agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.sum(keyword_flag("features", p).cast("long")).alias(n) for n, p in AMENITY_PATTERNS],
    )
    full = _classes(spark).join(F.broadcast(per), "interest_level", "left")
    stacked = full.select("interest_level", "listings", F.explode(F.array(*[
        F.struct(F.lit(n).alias("flag"), F.col(n).alias("hits")) for n, _ in AMENITY_PATTERNS
    ])).alias("s")).select("s.flag", "interest_level", "listings", "s.hits")
    n = F.coalesce(F.col("listings"), F.lit(0))
    return stacked.select(
        "flag", "interest_level", n.cast("bigint").alias("listings"),
        F.when(n > 0, F.col("hits") / n).alias("share"),
    )


def listing_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """One long table of the profile sections: class shares, numeric summaries,
    price histogram, top tags, the doorman tag search and class means.

    Columns: section, item, stat, value (DOUBLE).
    """
    def long(df: DataFrame, section: str, item: str, stats: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                     F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
            for s in stats
        ])).alias("r")).select("r.*")

    # One pass over the source: the distinct listings, projected to what the
    # sections read, are stored once and every section reads that copy.
    d = materialize(distinct_listings(spark, root, ["interest_level", "features", *NUMERIC]), "profile-input")
    lab = d.withColumn("interest_code", interest_code("interest_level")).where(F.col("interest_code").isNotNull())
    tags = tag_counts(d)
    parts = [
        long(class_frequency_of(d), "class_frequency", "interest_level", ["listings", "share"]),
        long(describe(d, NUMERIC), "describe_numeric", "column_name",
             ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        long(histogram(d, "price", 0.0, 10000.0, 10), "price_histogram", "bin", ["lower", "upper", "listings"]),
        long(top_k(tags, 30), "top_tags", "tag", ["rank", "occurrences"]),
        long(tags.where(F.col("tag").rlike("doorman")), "tag_search", "tag", ["occurrences"]),
        long(class_means_of(lab), "class_means", "interest_level",
             ["listings", "mean_bathrooms", "mean_bedrooms", "mean_price", "mean_latitude", "mean_longitude"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manager_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per manager_id over distinct listings (labelled or not): listings,
    listings with a valid posting time, the distinct ISO weeks they were
    posted in, listings per active week, and the share of the manager's
    labelled listings that are high interest (NULL without labelled ones).

    Bulk posters whose listings draw little interest stand out here.
    """
    from abode.functions import interest_code, parse_timestamp

    d = distinct_listings(spark, root, ["manager_id", "created", "interest_level"])
    ts = parse_timestamp("created")
    # ISO week: the year of the week's Thursday, then the ISO week number.
    thursday = F.date_sub(F.to_date(ts), F.weekday(ts) - 3)
    week = F.when(ts.isNotNull(), F.concat_ws("-", F.year(thursday), F.weekofyear(ts)))
    code = interest_code("interest_level")
    per = d.groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(ts).alias("timed_listings"),
        F.count(code).alias("_labelled"),
        F.count(F.when(code == 2, 1)).alias("_high"),
    )
    weeks = d.select("manager_id", week.alias("_week")).where(F.col("_week").isNotNull()).distinct() \
        .groupBy("manager_id").agg(F.count(F.lit(1)).alias("active_weeks"))
    out = per.join(weeks, "manager_id", "left")
    n_weeks = F.coalesce(F.col("active_weeks"), F.lit(0))
    return out.select(
        "manager_id", F.col("listings").cast("bigint"), F.col("timed_listings").cast("bigint"),
        n_weeks.cast("bigint").alias("active_weeks"),
        F.when(n_weeks > 0, F.col("timed_listings") / n_weeks).alias("listings_per_week"),
        F.when(F.col("_labelled") > 0, F.col("_high") / F.col("_labelled")).alias("high_share"),
    )


def listing_price_outliers(spark: SparkSession, root: str, min_count: int = 10, factor: float = 4.0) -> DataFrame:
    """Distinct listings whose price per bedroom is a junk price by both their
    building's and their manager's usual range: under the first quartile
    divided by ``factor``, or over the third times ``factor``. Studios count as
    one bedroom. Managers, and buildings, with fewer than ``min_count`` priced
    listings share one range."""
    rooms = F.when(F.col("bedrooms") < 1, F.lit(1)).otherwise(F.col("bedrooms"))
    rows = materialize(distinct_listings(spark, root, ["price", "bedrooms", "manager_id", "building_id"]).withColumn(
        "price_per_bedroom", F.col("price") / rooms), "room-prices")
    ranges = materialize(usual_ranges(rows, ["building_id", "manager_id"], "price_per_bedroom", min_count), "usual-ranges")
    out, far = rows, F.lit(True)
    for name in ("building", "manager"):
        own = ranges.where(F.col("key_name") == f"{name}_id")
        shared = own.where(F.col("key").isNull()).agg(F.struct(F.max("q1").alias("q1"), F.max("q3").alias("q3"))).scalar()
        lookup = own.where(F.col("key").isNotNull()).select(F.col("key").alias(f"{name}_id"), "q1", "q3", "support")
        out = lookup_join(out, lookup, f"{name}_id", weight="support").withColumns({
            f"{name}_{q}": F.coalesce(F.col(q), shared.getField(q)) for q in ("q1", "q3")}).drop("q1", "q3", "support")
        far &= (F.col("price_per_bedroom") < F.col(f"{name}_q1") / factor) | (F.col("price_per_bedroom") > F.col(f"{name}_q3") * factor)
    return out.where(far).select("listing_id", "price", "bedrooms", "price_per_bedroom",
                                 "building_q1", "building_q3", "manager_q1", "manager_q3")


def scoring_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how unlabelled listings differ from the labelled ones: missing
    values, unseen values and the gap between the distributions."""
    numeric, text = ["bathrooms", "bedrooms", "price", "latitude", "longitude"], ["manager_id", "building_id"]
    lengths = {f"{c}_len": F.when(F.col(c).isNotNull(), F.size(c)) for c in ("photos", "features")}
    read = [*numeric, *text, "photos", "features"]
    old, new = (of(spark, root, read).withColumns(lengths) for of in (distinct_listings, distinct_new_listings))
    return drift(old, new, numeric + list(lengths), text)
