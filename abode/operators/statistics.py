"""Statistics that combine from partial aggregates: named ones and a caller's own.

Partial aggregates of small groups (one point, one key) are made once, next to
the rows. Any union of such groups then gets its statistic from them, so a
large group is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

STATISTICS = ("mean", "sum", "count", "min", "max", "var", "std")


@dataclass(frozen=True)
class Statistic:
    """A caller's own statistic, for every operator that takes ``fn``.

    ``partial`` makes named aggregates of a column over some rows, ``merge`` joins
    those of several sets of rows into those of their union, and ``finish`` turns
    one set's into the result, a number or a struct. Both of the latter get the
    aggregates as columns by name, and with them ``cnt``, the number of values,
    which is always kept. Sets may be merged in any order and grouping.
    """

    name: str
    partial: Callable[[Column], dict[str, Column]]
    merge: Callable[[dict[str, Column]], dict[str, Column]]
    finish: Callable[[dict[str, Column]], Column]

    def __str__(self) -> str:
        return self.name

    def columns(self, name: str) -> dict[str, Column]:
        parts = ["cnt", *self.partial(F.lit(None).cast("double"))]
        return {part: F.col(f"_{part}_{name}") for part in parts}


def of_values(name: str, function: Callable[[list[float]], float | None]) -> Statistic:
    """A statistic from any Python function of a set's non-NULL values, which may
    return None.

    A set's values must fit into one task's memory, as nothing is known about how
    the function combines. Give a ``Statistic`` with real partial aggregates for
    large sets.
    """
    @F.pandas_udf(T.DoubleType())
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or not len(v) else function(list(v))).astype("float64")

    return Statistic(
        name, lambda v: {"values": F.collect_list(v)}, lambda p: {"values": F.flatten(F.collect_list(p["values"]))}, lambda p: apply(p["values"]))


def _exact(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _spread(p: dict[str, Column]) -> Column:
    n, total = p["cnt"], p["sum"]
    # Both products are exact, so equal values have no variance at all.
    var = F.when(n > 1, (_exact(n * p["squares"]) - _exact(total * total)).cast("double") / (n.cast("double") * (n - 1)))
    return F.struct(n.alias("count"), total.cast("double").alias("sum"), p["min"].alias("min"), p["max"].alias("max"),
                    F.sqrt(var).alias("std"), var.alias("var"))


# Count, sum, minimum, maximum, and the deviation and variance of a sample, of
# whole numbers.
SPREAD = Statistic(
    "spread",
    lambda v: {"sum": _exact(F.sum(v.cast("decimal(19,0)"))), "squares": _exact(F.sum(v.cast("decimal(19,0)") * v.cast("decimal(19,0)"))), "min": F.min(v), "max": F.max(v)},
    lambda p: {"sum": _exact(F.sum(p["sum"])), "squares": _exact(F.sum(p["squares"])), "min": F.min(p["min"]), "max": F.max(p["max"])},
    _spread,
)


def partials(value: Column, name: str, fn: str | Statistic = "mean") -> list[Column]:
    """Aggregates of ``value`` that statistic ``fn`` needs, as ``_<part>_<name>``."""
    if isinstance(fn, Statistic):
        return [c.alias(f"_{part}_{name}") for part, c in ({"cnt": F.count(value)} | fn.partial(value)).items()]
    if fn not in STATISTICS:
        raise ValueError(f"unknown statistic {fn!r}; expected one of {STATISTICS}")
    parts = {"sum": F.sum(value), "cnt": F.count(value)}
    if fn in ("min", "max"):
        parts[fn] = F.min(value) if fn == "min" else F.max(value)
    if fn in ("var", "std"):
        parts["sq"] = F.var_pop(value) * F.count(value)
    return [c.alias(f"_{part}_{name}") for part, c in parts.items()]


def partial_names(name: str, fn: str | Statistic = "mean") -> list[str]:
    """Columns that ``partials`` adds."""
    if isinstance(fn, Statistic):
        return [f"_{part}_{name}" for part in fn.columns(name)]
    extra = [fn] if fn in ("min", "max") else ["sq"] if fn in ("var", "std") else []
    return [f"_{part}_{name}" for part in ("sum", "cnt", *extra)]


def merge(name: str, fn: str | Statistic = "mean") -> list[Column]:
    """Aggregates that join the partials of several groups into those of their union."""
    if isinstance(fn, Statistic):
        parts = fn.columns(name)
        return [c.alias(f"_{part}_{name}") for part, c in ({"cnt": F.sum(parts["cnt"])} | fn.merge(parts)).items()]
    total, n = F.col(f"_sum_{name}"), F.col(f"_cnt_{name}")
    out = {"sum": F.sum(total), "cnt": F.sum(n)}
    if fn in ("min", "max"):
        out[fn] = F.min(f"_min_{name}") if fn == "min" else F.max(f"_max_{name}")
    if fn in ("var", "std"):
        # Squares within the groups plus those between their means.
        out["sq"] = F.sum(f"_sq_{name}") + F.sum(total * total / n) - F.sum(total) * F.sum(total) / F.sum(n)
    return [c.alias(f"_{part}_{name}") for part, c in out.items()]


def finish(name: str, fn: str | Statistic = "mean") -> Column:
    """The statistic from one group's partials; NULL without values, except
    that their count is 0. ``var`` and ``std`` are those of a sample."""
    if isinstance(fn, Statistic):
        return fn.finish(fn.columns(name))
    total, n = F.col(f"_sum_{name}"), F.col(f"_cnt_{name}")
    if fn == "mean":
        return total / n
    if fn in ("var", "std"):
        var = F.when(n > 1, F.greatest(F.col(f"_sq_{name}"), F.lit(0.0)) / (n - 1))
        return F.sqrt(var) if fn == "std" else var
    if fn == "count":
        return n.cast("double")
    return total if fn == "sum" else F.col(f"_{fn}_{name}")
