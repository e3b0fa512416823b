"""Hand-checkable cases: a six-row fit table and a three-row probe table."""

import math

import pytest
from pyspark.sql import functions as F
from abode.operators.groups import apply_group_stats, fit_group_stats
from abode.operators.joins import overlay_update
from abode.operators.spatial import neighbor_means
from abode.operators.temporal import rolling_rows_stat, trailing_stat
from abode.plans.stages import RollingHistory

FIT = [
    (1, "2016-04-01 00:00:00", 40.7000, -74.0000, "m1", 1000),
    (2, "2016-04-01 12:00:00", 40.7000, -74.0000, "m1", 2000),
    (3, "2016-04-02 00:00:00", 40.7005, -74.0005, "m1", 3000),
    (4, "2016-04-03 00:00:00", 40.7008, -73.9992, "m2", 4000),
    (5, "2016-04-10 00:00:00", 40.8000, -73.9000, "m3", 10000),
    (6, "2016-04-11 00:00:00", 0.0, 0.0, "m3", 12000),
]
PROBE = [
    (7, "2016-03-31 00:00:00", 40.7000, -74.0000, "m1", 1500),
    (8, "2016-04-02 00:00:00", 40.7004, -74.0001, "m2", 2500),
    (9, "2016-04-10 06:00:00", 41.0000, -73.0000, "m9", 0),
]
SCHEMA = "id long, created string, latitude double, longitude double, manager_id string, price long"


@pytest.fixture(scope="module")
def frames(spark):
    fit = spark.createDataFrame(FIT, SCHEMA)
    probe = spark.createDataFrame(PROBE, SCHEMA)
    return fit, probe


def by_id(df, col):
    return {r["id"]: r[col] for r in df.select("id", col).collect()}


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-6)


@pytest.mark.parametrize("metric,colocated,expected", [
    ("chebyshev", False, {7: 3500.0, 8: 2500.0, 9: None}),
    ("euclidean", False, {7: 3000.0, 8: 2500.0, 9: None}),
    ("chebyshev", True, {7: 2500.0, 8: 2500.0, 9: None}),
])
def test_neighbor_price_means(frames, metric, colocated, expected):
    fit, probe = frames
    out = neighbor_means(probe, fit, "latitude", "longitude", ["price"], 0.001, metric, colocated,
                         {"price": "m"})
    got = by_id(out, "m")
    assert all(approx(got[k], v) for k, v in expected.items()), got


def test_neighbor_null_coordinates_never_match(spark, frames):
    fit, _ = frames
    probe = spark.createDataFrame([(10, "x", None, -74.0, "m1", 1), (11, "x", 40.7, None, "m1", 1)], SCHEMA)
    nulls = spark.createDataFrame([(12, "x", None, None, "m1", 99999)], SCHEMA)
    out = neighbor_means(probe, fit.unionByName(nulls), "latitude", "longitude", ["price"], 0.001,
                         names={"price": "m"}, count_col="n")
    assert {r["id"]: (r["m"], r["n"]) for r in out.collect()} == {10: (None, 0), 11: (None, 0)}


def test_group_stats_rare_pool(frames):
    fit, probe = frames
    state = fit_group_stats(fit, "manager_id", ["price"], min_count=3)
    got = by_id(apply_group_stats(probe, state), "feature_price_groupby_manager_id_mean_min_3")
    assert approx(got[7], 2000.0) and approx(got[8], 26000 / 3) and approx(got[9], 26000 / 3)


def test_group_stats_without_fallback(frames):
    fit, probe = frames
    state = fit_group_stats(fit, "manager_id", ["price"], min_count=3, fallback=False)
    got = by_id(apply_group_stats(probe, state), "feature_price_groupby_manager_id_mean_min_3")
    assert got == {7: 2000.0, 8: None, 9: None}


def test_rolling_history_counts_rows(frames):
    fit, probe = frames
    model = RollingHistory("created", "id", "price", rows=2).fit(fit)
    got = by_id(model.transform(probe), model.output_name())
    assert model.output_name() == "feature_price_rollup_2_days"
    assert got == {7: None, 8: 2500.0, 9: 7000.0}


def test_two_row_rolling_mean(frames):
    fit, _ = frames
    timed = fit.withColumn("ts", F.to_timestamp_ntz("created"))
    got = by_id(rolling_rows_stat(timed, "ts", "id", "price", 2, "r"), "r")
    assert [got[i] for i in range(1, 7)] == [1000.0, 1500.0, 2500.0, 3500.0, 7000.0, 11000.0]


def test_trailing_day_is_open_at_both_ends(frames):
    fit, probe = frames
    f = fit.withColumn("ts", F.to_timestamp_ntz("created"))
    p = probe.withColumn("ts", F.to_timestamp_ntz("created"))
    out = trailing_stat(f, p, "ts", "id", "price", "1 day", False, "m", "n")
    got = {r["id"]: (r["m"], r["n"]) for r in out.collect()}
    assert got == {7: (None, 0), 8: (2000.0, 1), 9: (10000.0, 1)}


def test_overlay_update(spark):
    left = spark.createDataFrame([(k, 1) for k in range(5)], "k long, y long")
    right = spark.createDataFrame([(k, 2) for k in range(3)], "k long, y long")
    got = [r["y"] for r in overlay_update(left, right, "k").orderBy("k").collect()]
    assert got == [2, 2, 2, 1, 1]


def test_strict_label_code_fails_on_unknown(spark):
    from abode.functions import interest_code

    ok = spark.createDataFrame([("low",), ("high",)], "interest_level string")
    assert [r[0] for r in ok.select(interest_code("interest_level", strict=True)).collect()] == [0, 2]
    bad = spark.createDataFrame([("Low",)], "interest_level string")
    with pytest.raises(Exception):
        bad.select(interest_code("interest_level", strict=True)).collect()


def test_mapped_feature_and_date_parts(spark):
    from abode.plans.stages import DateParts, MappedFeature

    df = spark.createDataFrame([(["a", None, "a"], "ab", "2024-4-3 7:05:09"), (None, None, "bad")],
                               "tags array<string>, word string, created string")
    out = MappedFeature(["tags", "word"], "len").transform(df)
    out = DateParts("created", ["month", "day", "second", "microsecond"]).transform(out)
    rows = out.select("feature_tags_len", "feature_word_len", "feature_time_month", "feature_time_day",
                      "feature_time_second", "feature_time_microsecond").collect()
    assert [tuple(r) for r in rows] == [(3, 2, 4, 3, 9, 0), (None, None, None, None, None, None)]


def test_ordered_preview_and_tagged_union(spark):
    from abode.operators.setops import tagged_union
    from abode.operators.temporal import ordered_series

    df = spark.createDataFrame([(i, 10 - i) for i in range(10)], "id long, t long")
    assert sorted(r.id for r in ordered_series(df, "t", "id", first=3).collect()) == [7, 8, 9]
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id long, label string")
    b = spark.createDataFrame([(2, 5.0)], "id long, extra double")
    out = tagged_union(a, b)
    assert out.columns == ["id", "label", "extra", "is_fit"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", None, True), (1, "x", None, True), (2, None, 5.0, False)]
