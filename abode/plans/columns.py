"""Per-listing column jobs: labels, split, parsed times and simple features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from abode.functions import (
    AMENITY_PATTERNS, holdout_flag, interest_code, keyword_flag, one_hot,
    parse_timestamp, safe_divide, template_column,
)
from abode.plans.common import distinct_listings
from abode.plans.stages import KeepFeatures, MappedFeature, register_mapper


def encode_interest(spark: SparkSession, root: str) -> DataFrame:
    """Label codes 0, 1, 2 for exactly low, medium, high; NULL for anything else.

    Running it also counts the rows without a code, as metric ``unknown_labels``
    of the observation ``interest_labels``, which query listeners receive."""
    coded = distinct_listings(spark, root, ["interest_level"]).select(
        "listing_id", "interest_level", interest_code("interest_level").alias("interest_code")
    )
    return coded.observe("interest_labels", F.count_if(F.col("interest_code").isNull()).alias("unknown_labels"))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Training/holdout assignment by a fixed hash of listing_id."""
    return distinct_listings(spark, root, []).select("listing_id", holdout_flag("listing_id").alias("holdout"))


def one_hot_interest(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 indicator per class for each labelled listing."""
    coded = distinct_listings(spark, root, ["interest_level"]).withColumn("interest_code", interest_code("interest_level"))
    return coded.where(F.col("interest_code").isNotNull()).select("listing_id", *one_hot("interest_code"))


def parse_created(spark: SparkSession, root: str) -> DataFrame:
    """Posting time parsed to a zone-less timestamp, NULL when invalid."""
    return distinct_listings(spark, root, ["created"]).select(
        "listing_id", "created", parse_timestamp("created").alias("created_ts")
    )


def copy_raw_features(spark: SparkSession, root: str) -> DataFrame:
    """bathrooms, bedrooms and price copied under the feature_ prefix."""
    cols = ["bathrooms", "bedrooms", "price"]
    return distinct_listings(spark, root, ["bathrooms", "bedrooms", "price"]).select(
        "listing_id", *cols, *[F.col(c).alias(f"feature_{c}") for c in cols]
    )


def keep_feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """Keep listing_id and the columns starting with exactly ``feature_``.

    The input mixes names that must be kept with look-alikes that must not
    (other case, no underscore, the prefix not at the start).
    """
    mixed = distinct_listings(spark, root, ["price", "photos", "bedrooms"]).select(
        "listing_id",
        "price",
        F.col("price").alias("feature_price"),
        F.col("price").alias("intermediate_rollup"),
        F.size("photos").alias("Feature_photos"),
        F.col("bedrooms").alias("feature_bedrooms"),
        F.col("bedrooms").alias("featureless"),
    )
    return KeepFeatures(passthrough=["listing_id"]).transform(mixed)


def price_room_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Price per bedroom and per bathroom, keeping infinities for x/0."""
    return distinct_listings(spark, root, ["price", "bedrooms", "bathrooms"]).select(
        "listing_id",
        safe_divide("price", "bedrooms").alias("feature_price_bedroom_ratio"),
        safe_divide("price", "bathrooms").alias("feature_price_bathrooms_ratio"),
    )


def expression_feature(spark: SparkSession, root: str) -> DataFrame:
    """A user template over named columns, one of them with a dot in its name."""
    src = distinct_listings(spark, root, ["bedrooms", "bathrooms"]).select(
        "listing_id", F.col("bedrooms").alias("rooms.total"), "bathrooms"
    )
    expr = template_column("{0}*pow({1},2)-{0}", ["rooms.total", "bathrooms"])
    return src.select("listing_id", expr.cast("double").alias("feature_room_bath_expr"))


def array_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Number of photos and of amenity tags (NULL for a NULL array)."""
    return distinct_listings(spark, root, ["photos", "features"]).select(
        "listing_id",
        F.when(F.col("photos").isNotNull(), F.size("photos")).cast("int").alias("feature_photos_len"),
        F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("feature_features_len"),
    )


def amenity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen boolean amenity flags from the tag lists."""
    return distinct_listings(spark, root, ["features"]).select(
        "listing_id", *[keyword_flag("features", p).alias(f"feature_{n}") for n, p in AMENITY_PATTERNS]
    )


def created_parts(spark: SparkSession, root: str) -> DataFrame:
    """Month and day of month of the posting time."""
    ts = parse_timestamp("created")
    return distinct_listings(spark, root, ["created"]).select(
        "listing_id",
        F.month(ts).cast("int").alias("feature_time_month"),
        F.dayofmonth(ts).cast("int").alias("feature_time_day"),
    )


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab and line breaks."""
    return F.regexp_count(text, F.lit(r"[^ \t\n\r]+"))


def text_richness_features(spark: SparkSession, root: str, function: Callable[[Column], Column] = word_count) -> DataFrame:
    """A caller's own function of one column, by default the word count, applied
    to every text column of the listings. Outputs are named after the column
    and the function."""
    texts = ["description", "display_address", "street_address"]
    register_mapper(function.__name__, function)
    mapped = MappedFeature(texts, function.__name__).transform(distinct_listings(spark, root, texts))
    return mapped.drop(*texts)
