"""Properties: skew handling, partition independence, radius join versus brute force."""

import math
import random
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from abode.operators.joins import lookup_join
from abode.operators.spatial import neighbor_means
from abode.operators.temporal import forward_fill, ordered_series


@contextmanager
def conf(spark, key, value):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def test_lookup_join_spreads_a_hot_key(spark):
    # One key holds a third of the rows; NULL keys never match.
    rows = [("hot", i) for i in range(1000)] + [(f"k{i % 200}", i) for i in range(1800)] + [(None, -1)] * 200
    lookup = [("hot", 1.0)] + [(f"k{i}", float(i)) for i in range(150)]
    with conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), conf(spark, "spark.sql.adaptive.enabled", "false"):
        r = spark.createDataFrame(rows, "key string, v long")
        lk = spark.createDataFrame(lookup, "key string, stat double")
        out = lookup_join(r, lk, ["key"], "left", max_hot_keys=8)
        got = sorted((x.key or "", x.v, x.stat) for x in out.collect())
        parts = out.where(F.col("key") == "hot").select(F.spark_partition_id()).distinct().count()
    table = dict(lookup)
    expected = sorted((k or "", v, table.get(k)) for k, v in rows)
    assert got == expected
    assert parts > 1


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_scan_is_independent_of_partitioning(spark, parts):
    random.seed(7)
    # Many rows share one timestamp; ids break the ties.
    data = [(i, random.choice([0, 0, 0, 1, 2, 3]) * 1000, random.choice([None, 5, 7, 9])) for i in range(500)]
    df = spark.createDataFrame(data, "id long, t long, v long")
    seq = {r.id: r.seq for r in ordered_series(df.repartition(parts), "t", "id").collect()}
    expected = {row[0]: n + 1 for n, row in enumerate(sorted(data, key=lambda x: (x[1], x[0])))}
    assert seq == expected
    filled = {r.id: r.f for r in forward_fill(df.repartition(parts), "t", "id", "v", "f").collect()}
    last, want = None, {}
    for i, t, v in sorted(data, key=lambda x: (x[1], x[0])):
        last = v if v is not None else last
        want[i] = last
    assert filled == want


def brute(probe, fit, radius, metric, colocated):
    out = {}
    for pid, px, py in probe:
        vals = []
        for _, fx, fy, v in fit:
            if None in (px, py, fx, fy):
                continue
            dx, dy = px - fx, py - fy
            d = {"chebyshev": max(abs(dx), abs(dy)), "euclidean": math.sqrt(dx * dx + dy * dy),
                 "cityblock": abs(dx) + abs(dy)}[metric]
            if d < radius and (colocated or d > 0) and v is not None:
                vals.append(v)
        out[pid] = sum(vals) / len(vals) if vals else None
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("metric,colocated", [("chebyshev", False), ("euclidean", False),
                                              ("cityblock", True), ("chebyshev", True)])
def test_grid_join_equals_brute_force(spark, seed, metric, colocated):
    rnd = random.Random(seed)
    radius = 0.001

    def coord(base):
        c = rnd.choice([round(base + rnd.uniform(-0.003, 0.003), 4), base, base + radius, base - radius / 2])
        return None if rnd.random() < 0.03 else c

    fit = [(i, coord(40.7), coord(-74.0), rnd.choice([None, 1.0, 2.0, 5.0])) for i in range(150)]
    probe = [(100 + i, coord(40.7), coord(-74.0)) for i in range(60)] + [(999, fit[0][1], fit[0][2])]
    f = spark.createDataFrame(fit, "id long, x double, y double, v double")
    p = spark.createDataFrame(probe, "id long, x double, y double")
    got = {r.id: r.m for r in neighbor_means(p, f, "x", "y", ["v"], radius, metric, colocated, {"v": "m"}).collect()}
    want = brute(probe, fit, radius, metric, colocated)
    assert got.keys() == want.keys()
    for k in want:
        assert (got[k] is None and want[k] is None) or math.isclose(got[k], want[k], rel_tol=1e-12), k


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approx_quartiles_within_rank_error(spark, request, which):
    from abode.plans.common import distinct_listings, distinct_new_listings
    from abode.plans.profiling import approx_price_quartiles

    root = request.getfixturevalue(which)
    prices = sorted(
        r.price for r in distinct_listings(spark, root, ["price"]).unionByName(
            distinct_new_listings(spark, root, ["price"])).collect()
        if r.price is not None
    )
    n = len(prices)
    got = approx_price_quartiles(spark, root).collect()
    assert [r.q for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in got:
        below = sum(p < r.price for p in prices)
        at_most = sum(p <= r.price for p in prices)
        assert r.price in prices
        assert below <= (r.q + 0.001) * n and at_most >= (r.q - 0.001) * n, r


def test_lookup_join_with_dotted_column_names(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "`k` string, `v.x` long")
    lookup = spark.createDataFrame([("a", 10.0)], "k string, stat double")
    got = sorted((r[0], r[1], r[2]) for r in lookup_join(rows, lookup, ["k"], "left", max_hot_keys=2).collect())
    assert got == [("a", 1, 10.0), ("a", 2, 10.0), ("b", 3, None)]


def test_scans_handle_empty_inputs(spark):
    from abode.operators.temporal import asof_lookup, rolling_rows_stat, trailing_stat

    empty = spark.createDataFrame([], "id long, t timestamp_ntz, v long")
    probe = spark.sql("SELECT 1L AS id, TIMESTAMP_NTZ'2024-04-01 00:00:00' AS t")
    assert ordered_series(empty, "t", "id").count() == 0
    assert rolling_rows_stat(empty, "t", "id", "v", 7, "m").count() == 0
    got = trailing_stat(empty, probe, "t", "id", "v", "1 day", False, "m", "n").collect()
    assert [(r.id, r.m, r.n) for r in got] == [(1, None, 0)]
    got = asof_lookup(probe, empty, "t", "id", ["v"]).collect()
    assert [(r.id, r.v) for r in got] == [(1, None)]
