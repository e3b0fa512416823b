"""Running aggregates over one global order, without a single-task window.

A window with an ORDER BY but no PARTITION BY runs in one task. Here the rows
are range-partitioned on the full order key (so even a timestamp shared by a
third of the rows is split across tasks by its tie-breaker), each partition is
scanned in order with Arrow compute kernels, and a small table of per-partition
totals (one row per partition) supplies each partition's carry-in.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from abode.session import materialize, partitions_for


def _scan_batches(sum_cols, count_cols, last_cols):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pos = 0
        run_sum = {c: 0 for c in sum_cols}
        run_cnt = {c: 0 for c in count_cols}
        last = {c: None for c in last_cols}
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            cols = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            out = dict(cols)
            out["_lpos"] = pa.array(range(pos + 1, pos + n + 1), pa.int64())
            pos += n
            for c in sum_cols:
                vals = pc.fill_null(cols[c].cast(pa.int64()), 0)
                cum = pc.add_checked(pc.cumulative_sum_checked(vals), run_sum[c])
                run_sum[c] = cum[-1].as_py()
                out[f"_ls_{c}"] = cum
            for c in count_cols:
                ones = pc.cast(pc.is_valid(cols[c]), pa.int64())
                cum = pc.add(pc.cumulative_sum(ones), run_cnt[c])
                run_cnt[c] = cum[-1].as_py()
                out[f"_lc_{c}"] = cum
            for c in last_cols:
                filled = pc.fill_null_forward(cols[c])
                if last[c] is not None:
                    filled = pc.fill_null(filled, last[c])
                tail = filled[-1]
                if tail.is_valid:
                    last[c] = tail
                out[f"_ll_{c}"] = filled
            yield pa.RecordBatch.from_arrays(list(out.values()), names=list(out.keys()))
    return scan


# Whole numbers sum exactly. Others are summed to nine decimal places.
INTEGERS = ("tinyint", "smallint", "int", "bigint")
WHOLE_SUM, FRACTION_SUM = "decimal(38,0)", "decimal(37,9)"


def sum_type(dtype: str) -> str:
    """The type of running sums over a column of type ``dtype``."""
    return WHOLE_SUM if dtype in INTEGERS else FRACTION_SUM


def _split(df: DataFrame, col: str) -> DataFrame:
    """Add a fractional column's whole part and billionths, so that both sum as
    integers. NaN and infinities count as missing."""
    x = F.col(col).cast("double")
    x = F.when(~F.isnan(x) & (F.abs(x) < float("inf")), x)
    return df.withColumns({f"_whole_{col}": F.floor(x), f"_part_{col}": F.round((x - F.floor(x)) * 1e9).cast("long")})


def running_scan(
    df: DataFrame,
    order_by: list[str],
    sums: list[str] = (),
    counts: list[str] = (),
    lasts: list[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running aggregates over the global order ``order_by``.

    Adds ``_seq`` (1-based position), ``_rsum_<c>`` (running sum of column
    ``c``, NULL as 0, as the DECIMAL that ``sum_type`` names; a sum within one
    partition that outgrows 64 bits is an error),
    ``_rcnt_<c>`` (running count of non-NULL ``c``) and ``_rlast_<c>`` (last
    non-NULL ``c`` so far). ``order_by`` must be a total order (end it with a
    unique key) for the result to be deterministic.

    The scanned rows are written once to the session's checkpoint folder, so
    the per-partition totals and the final rows are read from the same data.
    """
    spark = df.sparkSession
    parts = partitions or partitions_for(df)
    counts, lasts, dtypes = list(counts), list(lasts), dict(df.dtypes)
    summed, sums, rows = list(sums), [], df
    for c in summed:
        if sum_type(dtypes[c]) == WHOLE_SUM:
            sums.append(c)
        else:
            rows = _split(rows, c)
            sums += [f"_whole_{c}", f"_part_{c}"]
    base = rows.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    base = base.withColumn("_pid", F.spark_partition_id())
    fields = list(base.schema.fields)
    fields.append(T.StructField("_lpos", T.LongType(), False))
    types = {f.name: f.dataType for f in base.schema.fields}
    fields += [T.StructField(f"_ls_{c}", T.LongType(), True) for c in sums]
    fields += [T.StructField(f"_lc_{c}", T.LongType(), True) for c in counts]
    fields += [T.StructField(f"_ll_{c}", types[c], True) for c in lasts]
    scanned = materialize(base.mapInArrow(_scan_batches(sums, counts, lasts), T.StructType(fields)), "scan")

    summary_aggs = [F.max("_lpos").alias("_n")]
    summary_aggs += [F.max_by(f"_ls_{c}", "_lpos").alias(f"_ts_{c}") for c in sums]
    summary_aggs += [F.max_by(f"_lc_{c}", "_lpos").alias(f"_tc_{c}") for c in counts]
    summary_aggs += [F.max_by(f"_ll_{c}", "_lpos").alias(f"_tl_{c}") for c in lasts]
    summary = scanned.groupBy("_pid").agg(*summary_aggs)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cn"),
        *[F.coalesce(F.sum(F.col(f"_ts_{c}").cast("decimal(38,0)")).over(before),
                     F.lit(0).cast("decimal(38,0)")).alias(f"_cs_{c}") for c in sums],
        *[F.coalesce(F.sum(f"_tc_{c}").over(before), F.lit(0)).alias(f"_cc_{c}") for c in counts],
        *[F.last(f"_tl_{c}", ignorenulls=True).over(before).alias(f"_cl_{c}") for c in lasts],
    )
    joined = scanned.join(F.broadcast(carry), "_pid")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("_cn") + F.col("_lpos")).alias("_seq"))
    total = lambda c: F.col(f"_cs_{c}") + F.col(f"_ls_{c}").cast("decimal(38,0)")
    for c in summed:
        if c in sums:
            whole = total(c)
        else:
            parts = total(f"_part_{c}").cast("decimal(28,0)") * F.lit(Decimal("0.000000001"))
            whole = total(f"_whole_{c}").cast("decimal(27,0)") + parts.cast("decimal(28,9)")
        out_cols.append(whole.cast(sum_type(dtypes[c])).alias(f"_rsum_{c}"))
    out_cols += [(F.col(f"_cc_{c}") + F.col(f"_lc_{c}")).alias(f"_rcnt_{c}") for c in counts]
    out_cols += [F.coalesce(F.col(f"_ll_{c}"), F.col(f"_cl_{c}")).alias(f"_rlast_{c}") for c in lasts]
    return joined.select(*out_cols)
