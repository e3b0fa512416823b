"""Named statistics of groups, neighbours and time frames against plain Python."""

import datetime as dt
import statistics as st

import pytest
from pyspark.sql import functions as F

from abode.operators.groups import apply_group_stats, fit_group_stats
from abode.operators.spatial import neighbor_means
from abode.operators.temporal import rolling_rows_stat, trailing_stat
from abode.plans.stages import MappedFeature, register_mapper
from abode.session import partitions_for

PLAIN = {
    "mean": st.fmean, "sum": sum, "count": len, "min": min, "max": max, "median": st.median,
    "var": lambda x: st.variance(x) if len(x) > 1 else None, "std": lambda x: st.stdev(x) if len(x) > 1 else None,
}
VALUES = [1.5, 2.5, None, -4.25, 10.0, 10.0, 0.1, None, None, 7.75]
START = dt.datetime(2024, 1, 1)


def expected(fn, values, needed=1):
    values = [v for v in values if v is not None]
    return PLAIN[fn](values) if len(values) >= max(needed, 1) else None


def same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == (None if want[k] is None else pytest.approx(want[k], abs=1e-6)), k


@pytest.fixture(scope="module")
def series(spark):
    rows = [(i, START + dt.timedelta(hours=i), v, "ab"[i % 2] if i < 8 else "c") for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "id long, t timestamp_ntz, v double, k string")


@pytest.mark.parametrize("fn", list(PLAIN))
@pytest.mark.parametrize("needed", [1, 2])
def test_rolling_rows(series, fn, needed):
    got = {r.id: r.s for r in rolling_rows_stat(series, "t", "id", "v", 3, "s", fn, needed).collect()}
    same(got, {i: expected(fn, VALUES[max(0, i - 2) : i + 1], needed) for i in range(len(VALUES))})


@pytest.mark.parametrize("fn", ["mean", "sum", "var", "std"])
def test_trailing_time(series, fn):
    got = {r.id: r.s for r in trailing_stat(series, series, "t", "id", "v", "3 hours", True, "s", "n", fn).collect()}
    same(got, {i: expected(fn, VALUES[max(0, i - 2) : i + 1]) for i in range(len(VALUES))})


@pytest.mark.parametrize("fn", ["mean", "sum", "count", "min", "max", "var", "std"])
def test_groups_and_their_rare_pool(series, fn):
    """Groups a and b have three values or more; c is rare, as is an unseen key."""
    state = fit_group_stats(series, "k", ["v"], min_count=3, fn=fn)
    probe = series.sparkSession.createDataFrame([("a",), ("b",), ("c",), ("new",)], "k string")
    got = {r[0]: r[1] for r in apply_group_stats(probe, state).select("k", f"feature_v_groupby_k_{fn}_min_3").collect()}
    rare = expected(fn, VALUES[8:])
    same(got, {"a": expected(fn, VALUES[0:8:2]), "b": expected(fn, VALUES[1:8:2]), "c": rare, "new": rare})


@pytest.mark.parametrize("fn", ["mean", "sum", "count", "min", "max", "var", "std"])
def test_neighbours(spark, fn):
    points = [(i, (i % 4) * 0.5, 0.0, v) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(points, "id long, x double, y double, v double")
    got = {r[0]: r[1] for r in neighbor_means(df, df, "x", "y", ["v"], 0.6, names={"v": "s"}, fn=fn).select("id", "s").collect()}
    near = lambda x: [v for _, u, _, v in points if 0 < abs(u - x) < 0.6]
    same(got, {i: expected(fn, near(x)) if fn != "count" else len([v for v in near(x) if v is not None]) for i, x, _, _ in points})


def test_registered_function_maps_columns(spark):
    register_mapper("doubled", lambda c: c * 2)
    row = MappedFeature(inputCols=["v"], function="doubled").transform(spark.createDataFrame([(4,)], "v int")).first()
    assert row.feature_v_doubled == 8


def test_partition_count_does_not_multiply_across_joins(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 3)
    joined = df
    for i in range(6):
        joined = joined.join(df.select("k", F.col("id").alias(f"id{i}")), "k")
    assert partitions_for(joined) <= partitions_for(df) + 8
