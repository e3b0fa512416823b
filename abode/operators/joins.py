"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from abode.session import shuffle_partitions


def _null_key(keys: list[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str] | str,
    how: str = "left",
    weight: str | None = None,
    max_hot_keys: int | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join ``rows`` (many per key, possibly skewed) to ``lookup`` (one row per key).

    A plain shuffle join sends every row of a key to one task, so a key holding
    a third of the rows would stall one task. Keys holding more than
    1/``max_hot_keys`` of the total weight are *hot*; there are at most
    ``max_hot_keys`` of them, so that key list has a proven size bound and is
    broadcast. Rows of hot keys (and rows with a NULL key, which never match)
    get a salt spread over ``salts`` values and the hot lookup rows are copied
    once per salt, so each hot key is joined by many tasks; other rows keep
    salt 0. ``weight`` names a lookup column holding each key's expected row
    count (such as the support a statistic was fitted on); without it the keys
    of ``rows`` are counted, which reads ``rows`` once more.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    spark = rows.sparkSession
    limit = max_hot_keys or max(64, 2 * shuffle_partitions(spark))
    n_salts = salts or max(8, shuffle_partitions(spark))

    if weight is None:
        weights = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_w"))
    else:
        weights = lookup.select(*keys, F.col(weight).cast("double").alias("_w"))
    weights = weights.where(~_null_key(keys))
    total = weights.agg(F.sum("_w")).scalar()
    hot = weights.where(F.col("_w") * F.lit(limit) > total).select(*keys, F.lit(True).alias("_hot"))
    spread = F.pmod(F.xxhash64(*[F.col("`" + c.replace("`", "``") + "`") for c in rows.columns]), F.lit(n_salts))
    salted_rows = (
        rows.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.when(F.col("_hot") | _null_key(keys), spread).otherwise(F.lit(0)).cast("int"))
        .drop("_hot")
    )
    all_salts = F.sequence(F.lit(0), F.lit(n_salts - 1))
    salted_lookup = (
        lookup.join(F.broadcast(hot), keys, "left")
        .withColumn("_salt", F.explode(F.when(F.col("_hot"), all_salts).otherwise(F.array(F.lit(0)))))
        .drop("_hot")
    )
    return salted_rows.join(salted_lookup, keys + ["_salt"], how).drop("_salt")


def attach_by_key(left: DataFrame, right: DataFrame, keys: list[str] | str) -> DataFrame:
    """Inner equi-join on unique keys, to attach derived columns to their rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return left.join(right, keys, "inner")


def overlay_update(left: DataFrame, right: DataFrame, keys: list[str] | str) -> DataFrame:
    """Overwrite ``left`` values with non-NULL ``right`` values of the same key.

    Only columns present on both sides are overlaid; no rows are added.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    shared = [c for c in right.columns if c in left.columns and c not in keys]
    r = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in shared])
    joined = left.join(r, keys, "left")
    return joined.select(
        *[
            F.coalesce(F.col(f"_r_{c}"), F.col(c)).alias(c) if c in shared else F.col(c)
            for c in left.columns
        ]
    )
