"""Shared inputs of the jobs: the tables and the labelled train/holdout views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from abode.operators.dedupe import distinct_by_key, holdout_rows, labelled_listings, training_rows
from abode.sources.tables import read_table


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listings")


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "new_listings")


# Listing columns the feature recipe reads; the long free-text columns are not among them.
RECIPE_COLUMNS = [
    "listing_id", "bathrooms", "bedrooms", "price", "latitude", "longitude", "manager_id",
    "building_id", "created", "features", "photos", "interest_level",
]


def distinct_listings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct listings, limited to ``columns`` when given."""
    return distinct_by_key(listings(spark, root), "listing_id", columns)


def distinct_new_listings(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct unlabelled listings, limited to ``columns`` when given."""
    return distinct_by_key(new_listings(spark, root), "listing_id", columns)


def labelled(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct labelled listings with ``interest_code`` and ``holdout``."""
    return labelled_listings(listings(spark, root), columns)


def fit_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled listings of the training split."""
    return training_rows(listings(spark, root), columns)


def probe_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled listings of the holdout split."""
    return holdout_rows(listings(spark, root), columns)
