"""Radius search: per-row statistics over fit points within a distance.

Spark would plan a radius condition as a nested-loop join. Instead both sides
are keyed by grid cell (cell width a shade above the radius), each probe point
is expanded to its 3 x 3 block of cells, and an equi-join on the cell finds
every candidate; the exact distance test then keeps true neighbours. Each fit
point lies in exactly one cell, so no pair is counted twice. The metrics are
all at least the Chebyshev distance, so the same cells serve all of them.

Co-located listings (a building's listings usually share one point) are
pre-aggregated on the fit side and de-duplicated on the probe side, so a
point holding a large share of the rows is one row on each side of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from abode.operators.joins import lookup_join
from abode.operators.statistics import Statistic, finish, merge, partials
from abode.session import shuffle_partitions

METRICS = ("chebyshev", "euclidean", "cityblock")


def distance(metric: str, dx: Column, dy: Column) -> Column:
    """Distance between two points from their coordinate differences."""
    if metric == "chebyshev":
        return F.greatest(F.abs(dx), F.abs(dy))
    if metric == "euclidean":
        return F.sqrt(dx * dx + dy * dy)
    if metric == "cityblock":
        return F.abs(dx) + F.abs(dy)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def _clean(c: str) -> Column:
    # NaN is treated as missing, as pandas does; it must not join or aggregate.
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def fit_points(fit: DataFrame, x_col: str, y_col: str, value_cols: list[str], fn: str | Statistic = "mean") -> DataFrame:
    """Fit rows pre-aggregated by exact point: ``_fx``, ``_fy``, ``_rows`` and
    the partial aggregates of ``fn`` per value column. Rows with a NULL or NaN coordinate
    are never anyone's neighbour and are dropped."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for v in value_cols:
        aggs += partials(_clean(v), v, fn)
    return (
        fit.select(_clean(x_col).alias("_fx"), _clean(y_col).alias("_fy"), *value_cols)
        .where(F.col("_fx").isNotNull() & F.col("_fy").isNotNull())
        .groupBy("_fx", "_fy")
        .agg(*aggs)
    )


def neighbor_pairs(probe_points: DataFrame, points: DataFrame, x_col: str, y_col: str, radius: float, metric: str = "chebyshev") -> DataFrame:
    """Each distinct probe point ``_px``, ``_py`` with every row of ``points`` (at
    ``_fx``, ``_fy``) nearer than ``radius``, and their distance ``_d``."""
    width = float(radius) * (1.0 + 1e-6)
    fit_pts = (
        points.withColumn("_cx", F.floor(F.col("_fx") / width))
        .withColumn("_cy", F.floor(F.col("_fy") / width))
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probes = (
        probe_points.select(_clean(x_col).alias("_px"), _clean(y_col).alias("_py"))
        .where(F.col("_px").isNotNull() & F.col("_py").isNotNull())
        .distinct()
        .withColumn("_o", F.explode(offsets))
        .withColumn("_cx", F.floor(F.col("_px") / width) + F.col("_o.dx"))
        .withColumn("_cy", F.floor(F.col("_py") / width) + F.col("_o.dy"))
        .drop("_o")
        # The points are few bytes, but each meets many others: by size alone, Spark
        # would put them all into one task.
        .repartition(shuffle_partitions(probe_points.sparkSession), "_cx", "_cy")
    )
    d = distance(metric, F.col("_px") - F.col("_fx"), F.col("_py") - F.col("_fy"))
    return probes.join(fit_pts, ["_cx", "_cy"], "inner").withColumn("_d", d).where(F.col("_d") < F.lit(float(radius)))


def neighbor_sums(
    probe_points: DataFrame,
    points: DataFrame,
    x_col: str,
    y_col: str,
    value_cols: list[str],
    radius: float,
    metric: str = "chebyshev",
    include_colocated: bool = False,
    fn: str | Statistic = "mean",
) -> DataFrame:
    """For each distinct probe point, the partial aggregates of ``value_cols``
    over fit points (from ``fit_points``) with ``distance < radius`` (and
    ``distance > 0`` unless ``include_colocated``). Output: x, y, ``_rows`` and
    the partials. Points without neighbours are absent.
    """
    pairs = neighbor_pairs(probe_points, points, x_col, y_col, radius, metric)
    if not include_colocated:
        pairs = pairs.where(F.col("_d") > F.lit(0.0))
    sums = [F.sum("_rows").alias("_rows")]
    for v in value_cols:
        sums += merge(v, fn)
    return pairs.groupBy("_px", "_py").agg(*sums).withColumnRenamed("_px", x_col).withColumnRenamed("_py", y_col)


def neighbor_value_counts(probe_points: DataFrame, fit: DataFrame, x_col: str, y_col: str, value: str, radius: float, metric: str = "chebyshev") -> DataFrame:
    """How often each non-NULL ``value`` occurs around each distinct probe point:
    x, y, ``colocated``, ``value`` and ``n``, those at the very point apart. Such
    counts give medians, which partial aggregates cannot."""
    points = fit.select(_clean(x_col).alias("_fx"), _clean(y_col).alias("_fy"), F.col(value).alias("value")).where(
        "_fx is not null and _fy is not null and value is not null").groupBy("_fx", "_fy", "value").agg(F.count(F.lit(1)).alias("n"))
    pairs = neighbor_pairs(probe_points, points, x_col, y_col, radius, metric)
    return pairs.groupBy(F.col("_px").alias(x_col), F.col("_py").alias(y_col), (F.col("_d") == 0).alias("colocated"), "value").agg(F.sum("n").alias("n"))


def neighbor_stat_name(col: str, metric: str = "chebyshev", fn: str | Statistic = "mean") -> str:
    """Generated feature name of a neighbour statistic."""
    return f"feature_{col}_{fn}_nbr_{metric}"


def neighbor_means(
    probe: DataFrame,
    fit: DataFrame,
    x_col: str,
    y_col: str,
    value_cols: list[str],
    radius: float,
    metric: str = "chebyshev",
    include_colocated: bool = False,
    names: dict | None = None,
    count_col: str | None = None,
    fn: str | Statistic = "mean",
) -> DataFrame:
    """Add to every probe row the mean, or another statistic ``fn``, of each
    value column over its neighbours.

    Statistics skip NULL values; a row without neighbours (or with a NULL
    coordinate) gets NULL. ``names`` maps value columns to output names
    (default ``feature_<col>_<fn>_nbr_<metric>``); ``count_col``, if given,
    receives the number of neighbour rows (0 when none).
    """
    names = names or {v: neighbor_stat_name(v, metric, fn) for v in value_cols}
    points = fit_points(fit, x_col, y_col, value_cols, fn)
    return neighbor_means_from_points(
        probe, points, x_col, y_col, value_cols, radius, metric, include_colocated, names, count_col, fn
    )


def neighbor_means_from_points(
    probe: DataFrame,
    points: DataFrame,
    x_col: str,
    y_col: str,
    value_cols: list[str],
    radius: float,
    metric: str,
    include_colocated: bool,
    names: dict,
    count_col: str | None = None,
    fn: str | Statistic = "mean",
) -> DataFrame:
    """``neighbor_means`` against fit points already aggregated by ``fit_points``."""
    sums = neighbor_sums(probe, points, x_col, y_col, value_cols, radius, metric, include_colocated, fn)
    per_point = sums.select(
        F.col(x_col).alias("_kx"), F.col(y_col).alias("_ky"),
        *[finish(v, fn).alias(names[v]) for v in value_cols],
        F.col("_rows").alias("_nrows"),
    )
    keyed = probe.withColumn("_kx", _clean(x_col)).withColumn("_ky", _clean(y_col))
    out = lookup_join(keyed, per_point, ["_kx", "_ky"], "left").drop("_kx", "_ky")
    if count_col:
        out = out.withColumn(count_col, F.coalesce(F.col("_nrows"), F.lit(0)).cast("bigint"))
    return out.drop("_nrows")
