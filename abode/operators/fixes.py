"""Merging a corrections feed into listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from abode.operators.dedupe import distinct_by_key
from abode.schema import FIXABLE_COLUMNS


def latest_fixes(fixes: DataFrame, columns: list[str] = FIXABLE_COLUMNS) -> DataFrame:
    """Per listing: for each column, the value of the latest correction (by
    ``fixed_at``, then larger ``fix_id``) whose value there is not NULL, as
    ``_fix_<c>`` (NULL if none), and ``fixes_applied``, the distinct fix ids.

    ``max_by`` aggregates combine map-side, so a listing corrected very many
    times does not pile up in one task.
    """
    fixes = distinct_by_key(fixes, "fix_id")
    order = F.struct("fixed_at", "fix_id")
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_fix_{c}") for c in columns]
    aggs.append(F.count(F.lit(1)).alias("fixes_applied"))
    return fixes.groupBy("listing_id").agg(*aggs)


def apply_fixes(listings: DataFrame, fixes: DataFrame, columns: list[str] = FIXABLE_COLUMNS) -> DataFrame:
    """Distinct listings with corrections applied, in the listings' column order,
    then ``fixes_applied``. Corrections of unknown listings add no rows; an
    empty array is a value."""
    base = distinct_by_key(listings, by_key=True)
    return merge_latest(base, latest_fixes(fixes, columns), columns)


def merge_latest(base: DataFrame, latest: DataFrame, columns: list[str] = FIXABLE_COLUMNS) -> DataFrame:
    """Overlay per-listing latest corrections (from ``latest_fixes``) on ``base``."""
    joined = base.join(latest, "listing_id", "left")
    cols = [F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in columns else F.col(c) for c in base.columns]
    cols.append(F.coalesce(F.col("fixes_applied"), F.lit(0)).cast("bigint").alias("fixes_applied"))
    return joined.select(*cols)


def unknown_fixes(listings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Corrections whose listing_id is not in ``listings``."""
    ids = listings.select("listing_id").distinct()
    return distinct_by_key(fixes, "fix_id").join(ids, "listing_id", "left_anti")
