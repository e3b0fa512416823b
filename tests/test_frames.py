"""Statistics over time frames, and a caller's own statistics, against plain Python."""

import datetime as dt
import math
import random
import statistics as st

import pytest
from pyspark.sql import functions as F
from abode.operators.groups import apply_group_stats, fit_group_stats
from abode.operators.spatial import neighbor_means
from abode.operators.statistics import Statistic, of_values

START = dt.datetime(2024, 1, 1)


def geomean(values):
    values = [v for v in values if v > 0]
    return math.exp(sum(map(math.log, values)) / len(values)) if values else None


MERGED = Statistic(
    "geomean",
    lambda v: {"logs": F.sum(F.when(v > 0, F.ln(v))), "n": F.count(F.when(v > 0, v))},
    lambda p: {"logs": F.sum(p["logs"]), "n": F.sum(p["n"])},
    lambda p: F.exp(p["logs"] / F.nullif(p["n"], F.lit(0))),
)
GEOMEANS = [MERGED, of_values("geomean", geomean)]


def rows(seed, n, hours):
    rng = random.Random(seed)
    when = lambda: None if rng.random() < 0.03 else START + dt.timedelta(hours=rng.randrange(hours))
    return [(i, when(), rng.choice([None, 0, 7, rng.randrange(900), rng.randrange(10**6), -5])) for i in range(n)]


def close(got, want):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == (None if v is None else pytest.approx(v, rel=1e-9)), k


@pytest.mark.parametrize("fn", GEOMEANS, ids=["merged", "any function"])
def test_own_statistic_of_groups_and_neighbours(spark, fn):
    rng = random.Random(6)
    data = [(i, rng.choice("aabbbbc"), float(rng.randrange(4)), float(rng.randrange(4)), rng.choice([None, 2.0, 3.5, -1.0, 40.0])) for i in range(60)]
    df = spark.createDataFrame(data, "id long, k string, x double, y double, v double")
    state = fit_group_stats(df, "k", ["v"], min_count=12, fn=fn)
    got = {r.k: r.feature_v_groupby_k_geomean_min_12 for r in apply_group_stats(df.select("k").distinct(), state).collect()}
    groups = {k: [v for _, g, _, _, v in data if g == k and v is not None] for k in "abc"}
    rare = geomean([v for values in groups.values() if len(values) < 12 for v in values])
    close(got, {k: geomean(v) if len(v) >= 12 else rare for k, v in groups.items()})
    near = {r.id: r.feature_v_geomean_nbr_chebyshev for r in neighbor_means(df, df, "x", "y", ["v"], 1.5, fn=fn).collect()}
    close(near, {i: geomean([v for _, _, a, b, v in data if v is not None and 0 < max(abs(a - x), abs(b - y)) < 1.5]) for i, _, x, y, _ in data})
