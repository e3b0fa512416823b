"""Posting-time jobs: rolling means, as-of lookups, forward fill and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.functions import parse_timestamp
from abode.operators.temporal import (
    asof_lookup, forward_fill, ordered_series, rolling_frames, rolling_rows_stat, trailing_stat,
)
from abode.plans.common import distinct_listings, fit_rows, probe_rows

ROLL_ROWS = 7


def _timed(df: DataFrame) -> DataFrame:
    return df.withColumn("created_ts", parse_timestamp("created"))


def _timed_fit(spark: SparkSession, root: str) -> DataFrame:
    return _timed(fit_rows(spark, root, ["created", "price"])).where(F.col("created_ts").isNotNull()).select(
        "listing_id", "created_ts", "price"
    )


def rolling_price_mean(spark: SparkSession, root: str) -> DataFrame:
    """Training listings: mean price over the row and the six before it in time order."""
    fit = _timed_fit(spark, root)
    out = rolling_rows_stat(fit, "created_ts", "listing_id", "price", ROLL_ROWS, "price_rollup_7")
    return out.select("listing_id", "created_ts", "price_rollup_7")


def rolling_price_band(spark: SparkSession, root: str, min_periods: int = 5) -> DataFrame:
    """All listings with a posting time: how prices spread over the listing and
    the six before it, NULL until ``min_periods`` of them are known. The filled
    mean counts a missing price as 0 and needs as many rows instead."""
    rows = _timed(distinct_listings(spark, root, ["created", "price"])).where(F.col("created_ts").isNotNull())
    price = F.col("price")
    framed = rolling_frames(rows.select("listing_id", "created_ts", "price"), "created_ts", "listing_id", ROLL_ROWS, {
        "price_count_7": F.count(price), "_sum": F.sum(price), "_min": F.min(price), "_max": F.max(price),
        "_std": F.stddev_samp(price), "_var": F.var_samp(price), "_prices": F.collect_list(price),
        "_rows": F.count(F.lit(1)), "_filled": F.avg(F.coalesce(price, F.lit(0))),
    })
    ordered, n = F.sort_array("_prices"), F.size("_prices")
    middle = lambda i: F.get(ordered, F.floor(i).cast("int")).cast("double")
    stats = {"sum": F.col("_sum").cast("double"), "min": F.col("_min"), "max": F.col("_max"),
             "median": (middle((n - 1) / 2) + middle(n / 2)) / 2, "std": F.col("_std"), "var": F.col("_var")}
    return framed.select(
        "listing_id", "created_ts", "price_count_7",
        *[F.when(F.col("price_count_7") >= min_periods, c).alias(f"price_{name}_7") for name, c in stats.items()],
        F.when(F.col("_rows") >= min_periods, F.col("_filled")).alias("price_mean_filled_7"),
    )


def rolling_price_mean_time(spark: SparkSession, root: str) -> DataFrame:
    """Training listings: mean price over training listings in (t - 7 days, t]."""
    fit = _timed_fit(spark, root)
    out = trailing_stat(fit, fit, "created_ts", "listing_id", "price", "7 days", True,
                        "price_mean_7d", "price_rows_7d")
    return out.select("listing_id", "created_ts", "price_mean_7d", "price_rows_7d")


def trailing_day_price_mean(spark: SparkSession, root: str) -> DataFrame:
    """Holdout listings: mean price of training listings in (t - 1 day, t)."""
    fit = _timed_fit(spark, root)
    probe = _timed(probe_rows(spark, root, ["created"])).select("listing_id", "created_ts")
    out = trailing_stat(fit, probe, "created_ts", "listing_id", "price", "1 day", False,
                        "trailing_price_mean", "trailing_rows")
    return out.select("listing_id", "trailing_price_mean", "trailing_rows")


def forward_fill_price(spark: SparkSession, root: str) -> DataFrame:
    """All listings with a posting time: price carried forward in time order."""
    rows = _timed(distinct_listings(spark, root, ["created", "price"])).where(F.col("created_ts").isNotNull())
    out = forward_fill(rows.select("listing_id", "created_ts", "price"), "created_ts", "listing_id",
                       "price", "price_filled")
    return out.select("listing_id", "created_ts", "price", "price_filled")


def asof_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Holdout listings: price and time of the latest priced training listing at or before them."""
    fit = _timed_fit(spark, root).where(F.col("price").isNotNull()).withColumn("asof_created_ts", F.col("created_ts"))
    probe = _timed(probe_rows(spark, root, ["created"])).select("listing_id", "created_ts")
    out = asof_lookup(probe, fit, "created_ts", "listing_id", ["price", "asof_created_ts"],
                      {"price": "asof_price", "asof_created_ts": "asof_created_ts"})
    return out.select("listing_id", "asof_price", "asof_created_ts")


def price_rollup_history(spark: SparkSession, root: str) -> DataFrame:
    """Holdout listings: the latest seven-row rolling training mean price as of
    their posting time, and that mean minus their price."""
    from abode.plans.stages import RollingHistory

    fit = fit_rows(spark, root, ["created", "price"]).select("listing_id", "created", "price")
    model = RollingHistory("created", "listing_id", "price", ROLL_ROWS).fit(fit)
    probe = probe_rows(spark, root, ["created", "price"]).select("listing_id", "created", "price")
    name = model.output_name()
    out = model.transform(probe)
    return out.select(
        "listing_id", F.col(name).alias("feature_price_rollup_7_days"),
        (F.col(name) - F.col("price")).alias("feature_history_price_diff"),
    )


def ordered_price_series(spark: SparkSession, root: str) -> DataFrame:
    """All priced listings with a posting time, numbered 1, 2, 3, ... in time order."""
    rows = _timed(distinct_listings(spark, root, ["created", "price"])).where(
        F.col("created_ts").isNotNull() & F.col("price").isNotNull()
    ).select("listing_id", "created_ts", "price")
    return ordered_series(rows, "created_ts", "listing_id").select("listing_id", "created_ts", "price", "seq")
