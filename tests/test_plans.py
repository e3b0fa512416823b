"""Plan shape: no job joins two data tables by nested loops or cartesian
products, and listing columns a job does not use are not read."""

import importlib

import pytest


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbour_pairs_are_spread_over_tasks(spark):
    from pyspark.sql import functions as F

    from abode.operators.spatial import fit_points, neighbor_pairs

    # Few bytes, but many pairs: a size-based plan would make one task of them.
    grid = spark.range(900).select((F.col("id") % 30).cast("double").alias("x"), (F.col("id") / 30).cast("int").cast("double").alias("y"))
    pairs = neighbor_pairs(grid, fit_points(grid, "x", "y", []), "x", "y", 2.0)
    assert sum(1 for part in pairs.rdd.glom().map(len).collect() if part) > 1
