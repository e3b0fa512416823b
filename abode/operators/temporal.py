"""Time-ordered features over one global, irregular series.

All of these are built on ``running_scan``: prefix sums and carried values over
the order ``(time, kind, id)``, where ``kind`` places query markers before or
after the data rows that share their timestamp. A frame aggregate is then a
difference of two prefix sums, and an as-of lookup is the value carried up to
a marker. No step runs a window over the whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from abode.operators.scan import INTEGERS, running_scan

# Order of rows sharing a timestamp: markers asking "strictly before t" come
# first, then data rows, then markers asking "at or before t".
BEFORE, DATA, AFTER = 0, 1, 2


def ordered_series(df: DataFrame, ts: str, id_col: str, seq_col: str = "seq", first: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... in ``(ts, id)`` order with no gaps; ``first``
    keeps only the first rows, as a preview."""
    out = running_scan(df, [ts, id_col]).withColumnRenamed("_seq", seq_col)
    return out.where(F.col(seq_col) <= first) if first is not None else out


def forward_fill(df: DataFrame, ts: str, id_col: str, value: str, out: str) -> DataFrame:
    """Each row's own ``value`` if not NULL, else the last earlier non-NULL one
    in ``(ts, id)`` order; NULL when there is none."""
    scanned = running_scan(df, [ts, id_col], lasts=[value])
    return scanned.withColumnRenamed(f"_rlast_{value}", out)


def asof_lookup(
    probe: DataFrame,
    fit: DataFrame,
    ts: str,
    id_col: str,
    values: list[str],
    out_names: dict | None = None,
) -> DataFrame:
    """Backward as-of join: each probe row takes, per value column, the value of
    the last fit row in ``(ts, id)`` order with ``fit.ts <= probe.ts`` and a
    non-NULL value. Fit rows at the probe's own second count. A probe with a
    NULL time gets NULL. Returns the probe rows with the looked-up columns.
    """
    out_names = out_names or {v: v for v in values}
    fit_rows = fit.where(F.col(ts).isNotNull()).select(
        F.col(ts).alias("_t"), F.lit(DATA).alias("_k"), F.col(id_col).alias("_id"),
        F.lit(None).cast("long").alias("_ref"), *[F.col(v).alias(f"_v_{v}") for v in values],
    )
    types = dict(fit.select(*values).dtypes)
    markers = probe.where(F.col(ts).isNotNull()).select(
        F.col(ts).alias("_t"), F.lit(AFTER).alias("_k"), F.col(id_col).alias("_id"),
        F.col(id_col).cast("long").alias("_ref"),
        *[F.lit(None).cast(types[v]).alias(f"_v_{v}") for v in values],
    )
    scanned = running_scan(fit_rows.unionByName(markers), ["_t", "_k", "_id"],
                           lasts=[f"_v_{v}" for v in values])
    found = scanned.where(F.col("_k") == AFTER).select(
        F.col("_ref").alias(id_col), *[F.col(f"_rlast__v_{v}").alias(out_names[v]) for v in values]
    )
    return probe.join(found, id_col, "left")


# Statistics of a frame that are not differences of running sums.
_FRAME = {"min": F.min, "max": F.max, "median": F.median, "var": F.var_samp, "std": F.stddev_samp}


def rolling_rows_stat(
    df: DataFrame, ts: str, id_col: str, value: str, rows: int, out: str,
    fn: str = "mean", min_periods: int = 1, count_out: str | None = None,
) -> DataFrame:
    """A statistic of non-NULL ``value`` over each row and the ``rows - 1`` rows
    before it in ``(ts, id)`` order (fewer at the start); NULL when the frame
    has fewer than ``min_periods`` values, or none.

    ``mean``, ``sum`` and ``count`` are differences of prefix sums, the lagged
    one found by an equi-join on the unique position. ``min``, ``max``,
    ``median``, ``var`` and ``std`` send each value to the ``rows`` positions
    whose frames hold it, so no task sees more than ``rows`` values at a time.
    """
    if fn in _FRAME:
        numbered = running_scan(df, [ts, id_col])
        reach = F.explode(F.sequence(F.col("_seq"), F.col("_seq") + rows - 1)).alias("_seq")
        frames = numbered.select(reach, F.col(value).cast("double").alias("_v")).groupBy("_seq").agg(
            F.count("_v").alias("_n"), _FRAME[fn]("_v").alias("_stat"))
        joined, n, stat = numbered.join(frames, "_seq", "left"), F.col("_n"), F.col("_stat")
    else:
        scanned = running_scan(df, [ts, id_col], sums=[value], counts=[value])
        s, c = f"_rsum_{value}", f"_rcnt_{value}"
        lag = scanned.select((F.col("_seq") + rows).alias("_seq"), F.col(s).alias("_ps"), F.col(c).alias("_pc"))
        joined = scanned.join(lag, "_seq", "left")
        total = (F.col(s) - F.coalesce(F.col("_ps"), F.lit(0).cast(dict(scanned.dtypes)[s]))).cast("double")
        n = F.col(c) - F.coalesce(F.col("_pc"), F.lit(0))
        stat = {"mean": total / n, "sum": total, "count": n.cast("double")}[fn]
    added = {out: F.when((n > 0) & (n >= min_periods), stat)}
    if count_out:
        added[count_out] = n.cast("bigint")
    return joined.withColumns(added).select(*[c for c in df.columns if c not in added], *added)


# Rows per partition of a row-frame window.
FRAME_BLOCK = 4_096


def rolling_frames(df: DataFrame, ts: str, id_col: str, rows: int, aggregates: dict[str, Column]) -> DataFrame:
    """Add any aggregates over each row and the ``rows - 1`` rows before it in
    ``(ts, id)`` order (fewer at the start).

    The ordered rows are cut into blocks, each with a copy of the last rows of
    the block before it, so that the window runs in many tasks of bounded size.
    """
    size = max(FRAME_BLOCK, rows)
    block = lambda ahead: F.floor((F.col("_seq") - 1 + ahead) / size)
    placed = running_scan(df, [ts, id_col]).withColumn("_own", block(0)).withColumn(
        "_block", F.explode(F.array_distinct(F.array(F.col("_own"), block(rows - 1)))))
    frame = Window.partitionBy("_block").orderBy("_seq").rowsBetween(1 - rows, 0)
    framed = placed.withColumns({name: a.over(frame) for name, a in aggregates.items()})
    return framed.where(F.col("_own") == F.col("_block")).drop("_seq", "_own", "_block")


def window_sums(
    fit: DataFrame,
    probe: DataFrame,
    ts: str,
    id_col: str,
    value: str,
    length: str,
    include_end: bool,
) -> DataFrame:
    """Sum and non-NULL count of fit ``value`` over a time frame ending at each
    probe row's time ``t``: ``(t - length, t]`` when ``include_end`` (rows tied
    at ``t`` count), else ``(t - length, t)``. ``length`` is an interval text
    such as ``'7 days'``. Returns ``id``, ``_fsum`` (DECIMAL) and ``_fcnt`` for
    probe rows with a time.
    """
    scanned = running_scan(_with_markers(fit, probe, ts, id_col, value, length, include_end), _MARKED, sums=["_v"], counts=["_v"])
    marks = scanned.where(F.col("_side") != 0)
    upto = F.col("_rsum__v")
    return marks.groupBy(F.col("_ref").alias(id_col)).agg(
        F.sum(F.when(F.col("_side") > 0, upto).otherwise(-upto)).alias("_fsum"),
        F.sum(F.col("_rcnt__v") * F.col("_side")).cast("bigint").alias("_fcnt"),
    )


_MARKED = ["_t", "_k", "_id", "_side"]


def _with_markers(fit: DataFrame, probe: DataFrame, ts: str, id_col: str, value: str, length: str, include_end: bool) -> DataFrame:
    """Fit values ``_v`` with two markers for each probe row with a time, where its
    frame starts (``_side`` -1) and ends (1). Sort it by ``_MARKED``."""
    dtype = dict(fit.dtypes)[value]
    dtype = "bigint" if dtype in INTEGERS else "double"
    data = fit.where(F.col(ts).isNotNull()).select(
        F.col(ts).alias("_t"), F.lit(DATA).alias("_k"), F.col(id_col).cast("long").alias("_id"),
        F.lit(None).cast("long").alias("_ref"), F.lit(0).alias("_side"),
        F.col(value).cast(dtype).alias("_v"),
    )
    p = probe.where(F.col(ts).isNotNull())
    end_kind = AFTER if include_end else BEFORE
    ends = p.select(
        F.col(ts).alias("_t"), F.lit(end_kind).alias("_k"), F.col(id_col).cast("long").alias("_id"),
        F.col(id_col).cast("long").alias("_ref"), F.lit(1).alias("_side"), F.lit(None).cast(dtype).alias("_v"),
    )
    starts = p.select(
        (F.col(ts) - F.expr(f"INTERVAL {length}")).alias("_t"), F.lit(AFTER).alias("_k"),
        F.col(id_col).cast("long").alias("_id"), F.col(id_col).cast("long").alias("_ref"),
        F.lit(-1).alias("_side"), F.lit(None).cast(dtype).alias("_v"),
    )
    return data.unionByName(ends).unionByName(starts)


def trailing_stat(
    fit: DataFrame, probe: DataFrame, ts: str, id_col: str, value: str, length: str,
    include_end: bool, out: str, count_out: str, fn: str = "mean",
) -> DataFrame:
    """Probe rows with the mean (or ``sum``, ``var``, ``std``) and count of
    non-NULL fit values in their frame (see ``window_sums``); NULL and 0 when
    the frame is empty or time is NULL. ``var`` and ``std`` are those of a
    sample and need two values."""
    joined = probe.join(window_sums(fit, probe, ts, id_col, value, length, include_end), id_col, "left")
    n, total = F.coalesce(F.col("_fcnt"), F.lit(0)), F.col("_fsum").cast("double")
    stat, needed = {"mean": total / n, "sum": total}.get(fn), 1
    if fn in ("var", "std"):
        squares = fit.select(ts, id_col, (F.col(value).cast("double") * F.col(value)).alias("_square"))
        squared = window_sums(squares, probe, ts, id_col, "_square", length, include_end)
        joined = joined.join(squared.select(id_col, F.col("_fsum").cast("double").alias("_squares")), id_col, "left")
        var, needed = F.greatest(F.col("_squares") - total * total / n, F.lit(0.0)) / (n - 1), 2
        stat = F.sqrt(var) if fn == "std" else var
    elif stat is None:
        raise ValueError(f"unknown statistic {fn!r}; expected mean, sum, var or std")
    return joined.select(*probe.columns, F.when(n >= needed, stat).alias(out), n.cast("bigint").alias(count_out))
