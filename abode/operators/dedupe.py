"""Row identity: one row per key, and the labelled train/holdout views of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from abode.functions import holdout_flag, interest_code, parse_timestamp


def distinct_by_key(
    df: DataFrame, key: str | list[str] = "listing_id", columns: list[str] | None = None,
    by_key: bool = False,
) -> DataFrame:
    """One row per key, keeping ``columns`` (default: all).

    In these tables rows sharing a key are exact copies, so the distinct rows
    of any projection that includes the key are one per key. Projecting first
    lets the scan skip unused columns (long descriptions, photo lists), and a
    distinct over the projection runs as a hash aggregate that collapses
    copies map-side, so a key with very many copies never lands on one task.

    ``by_key`` groups on the key alone instead. Use it for wide rows that are
    joined on the key next: copies still collapse map-side, and the result is
    already partitioned by the key, so the join does not shuffle the wide
    rows a second time.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if columns is not None:
        df = df.select(*keys, *[c for c in columns if c not in keys])
    return df.dropDuplicates(keys) if by_key else df.distinct()


def labelled_listings(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct listings whose label is exactly low, medium or high, with
    ``interest_code`` and the ``holdout`` flag added. ``columns`` limits the
    listing columns kept (``interest_level`` is always kept)."""
    if columns is not None and "interest_level" not in columns:
        columns = list(columns) + ["interest_level"]
    return (
        # Whole rows are wide and are joined back on listing_id (reports of
        # raw rows): group on the key so that join needs no second shuffle.
        distinct_by_key(listings, "listing_id", columns, by_key=columns is None)
        .withColumn("interest_code", interest_code("interest_level"))
        .where(F.col("interest_code").isNotNull())
        .withColumn("holdout", holdout_flag("listing_id"))
    )


def training_rows(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Labelled listings of the training split: the rows all feature state is fitted on."""
    return labelled_listings(listings, columns).where(~F.col("holdout"))


def holdout_rows(listings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Labelled listings of the holdout split."""
    return labelled_listings(listings, columns).where(F.col("holdout"))


def with_created_ts(df: DataFrame, src: str = "created", out: str = "created_ts") -> DataFrame:
    """Add the parsed posting time (NULL when the text is not a valid time)."""
    return df.withColumn(out, parse_timestamp(src))
