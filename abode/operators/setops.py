"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def tagged_union(fit: DataFrame, probe: DataFrame, flag: str = "is_fit") -> DataFrame:
    """Stack two tables by column name with an origin flag (true for ``fit``).

    Every row is kept, repeats included; a column missing on one side is NULL
    there. Columns come in ``fit`` order, then those only ``probe`` has, then
    the flag.
    """
    a = fit.withColumn(flag, F.lit(True))
    b = probe.withColumn(flag, F.lit(False))
    order = [c for c in fit.columns] + [c for c in probe.columns if c not in fit.columns] + [flag]
    return a.unionByName(b, allowMissingColumns=True).select(*order)
