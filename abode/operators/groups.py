"""Group statistics with a support threshold and a pooled fallback for rare groups.

This is target encoding: each group key with enough training rows gets its own
statistic; rows of rare or unseen keys get one value pooled over all rare rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T

from abode.operators.joins import lookup_join
from abode.operators.statistics import Statistic, finish, merge, partials


@dataclass
class GroupStatsState:
    """Fitted state: the common groups' statistics and the pooled fallback."""

    key: str
    value_cols: list[str]
    min_count: int
    common: DataFrame  # key, one statistic column per value column, support
    fallback: dict  # value column -> pooled statistic over rare rows (or None)
    fn: str | Statistic = "mean"


def fit_group_stats(
    fit: DataFrame, key: str, value_cols: list[str], min_count: int = 10,
    fallback: bool = True, store=None, fn: str | Statistic = "mean",
) -> GroupStatsState:
    """Learn a statistic (``fn``, see ``statistics``) of ``value_cols`` per group of ``fit``.

    Support is the non-NULL count of the first value column, and the threshold
    is inclusive. A NULL key never forms a group but its rows join the rare
    pool. The fallback is the statistic over the pooled rare *rows*, computed from
    per-group partial aggregates so no row-level join is needed. ``fallback=False``
    leaves rare and unseen keys NULL. ``store``, if given, persists the
    per-group partial aggregates (e.g. ``abode.session.materialize``) so the common
    groups and the fallback are both read from them instead of aggregating the
    fit rows twice.
    """
    groups = fit.groupBy(key).agg(*[c for v in value_cols for c in partials(F.col(v).cast("double"), v, fn)])
    if store is not None:
        groups = store(groups, "group-sums")
    support = F.col(f"_cnt_{value_cols[0]}")
    is_common = F.col(key).isNotNull() & (support >= min_count)
    common = groups.where(is_common).select(
        key,
        *[finish(v, fn).alias(v) for v in value_cols],
        support.alias("support"),
    )
    fb = {v: None for v in value_cols}
    if fallback:
        pooled = groups.where(~is_common).agg(*[c for v in value_cols for c in merge(v, fn)])
        pooled = pooled.select(*[finish(v, fn).alias(v) for v in value_cols]).collect()[0]
        fb = {v: pooled[v] for v in value_cols}
    return GroupStatsState(key, list(value_cols), min_count, common, fb, fn)


def group_stat_name(col: str, key: str, fn: str = "mean", min_count: int = 10, prefix: str = "feature_") -> str:
    """Generated feature name of a group statistic."""
    return f"{prefix}{col}_groupby_{key}_{fn}_min_{min_count}"


def apply_group_stats(df: DataFrame, state: GroupStatsState, prefix: str = "feature_") -> DataFrame:
    """Attach each row's group statistic (or the fallback) as a feature column."""
    names = {v: group_stat_name(v, state.key, state.fn, state.min_count, prefix) for v in state.value_cols}
    lookup = state.common.select(
        state.key, "support", *[F.col(v).alias(f"_gs_{v}") for v in state.value_cols]
    )
    joined = lookup_join(df, lookup, [state.key], "left", weight="support").drop("support")
    out = joined
    for v in state.value_cols:
        fb = state.fallback.get(v)
        val = F.col(f"_gs_{v}")
        kind = joined.schema[f"_gs_{v}"].dataType
        if not isinstance(kind, T.StructType):
            kind = T.DoubleType()
        if fb is not None:
            constant = F.struct(*map(F.lit, fb)) if isinstance(kind, T.StructType) else F.lit(fb)
            val = F.coalesce(val, constant.cast(kind))
        out = out.withColumn(names[v], val.cast(kind))
    return out.drop(*[f"_gs_{v}" for v in state.value_cols])


def rare_rows(fit: DataFrame, state: GroupStatsState) -> DataFrame:
    """Fit rows whose key is not a common group (NULL keys included): the rare pool."""
    common_keys = state.common.select(state.key, "support", F.lit(True).alias("_common"))
    marked = lookup_join(fit, common_keys, [state.key], "left", weight="support")
    return marked.where(F.col("_common").isNull()).drop("_common", "support")
