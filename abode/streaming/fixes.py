"""Continuous merge of the corrections feed into listings.

The merge state holds, per listing and fixable column, the latest correction
so far as a (fixed_at, fix_id, value) struct, and the number of distinct
corrections. Each micro-batch folds its corrections into the previous state
version and writes the next version (as a new attempt folder, so a replayed
batch never doubles a count); a late correction loses to a newer one already
in the state because the fold keeps the larger (fixed_at, fix_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.operators.dedupe import distinct_by_key
from abode.schema import FIXABLE_COLUMNS, LISTING_FIXES_SCHEMA
from abode.session import finish_run, key_of, new_run, work_dir
from abode.sources.tables import read_table
from abode.streaming.common import batch_outputs, file_cap, once, run_available, table_files, write_batch


def _batch_state(fixes: DataFrame) -> DataFrame:
    order = F.struct("fixed_at", "fix_id")
    aggs = [
        F.max_by(F.struct(order.alias("k"), F.col(c).alias("v")), F.when(F.col(c).isNotNull(), order)).alias(c)
        for c in FIXABLE_COLUMNS
    ]
    return fixes.groupBy("listing_id").agg(*aggs, F.count(F.lit(1)).alias("fixes_applied"))


def _fold(old: DataFrame, new: DataFrame) -> DataFrame:
    both = old.unionByName(new)
    aggs = [F.max_by(F.col(c), F.col(c).getField("k")).alias(c) for c in FIXABLE_COLUMNS]
    return both.groupBy("listing_id").agg(*aggs, F.sum("fixes_applied").alias("fixes_applied"))


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """State version (batch id) -> folder of its complete attempt."""
    return batch_outputs(spark, path)


def merge_stream(
    spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    """Fold corrections arriving under ``source`` into ``out``/state/v=<batch>.
    Repeated correction rows count once, also across restarts."""
    fixes = (
        spark.readStream.schema(LISTING_FIXES_SCHEMA).option("pathGlobFilter", pattern)
        .options(**file_cap(max_files)).parquet(source)
        .dropDuplicates(["fix_id"])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = _versions(spark, f"{out}/state")
        earlier = [v for v in versions if v < batch_id]
        new = _batch_state(batch)
        if earlier:
            new = _fold(spark.read.parquet(versions[max(earlier)]), new)
        write_batch(new, f"{out}/state", batch_id)

    run_available(fixes.writeStream.foreachBatch(once(handle)), f"{out}/_checkpoint")


def corrected_listings(spark: SparkSession, listings: DataFrame, out: str) -> DataFrame:
    """Distinct listings with the latest merged state applied."""
    base = distinct_by_key(listings, by_key=True)
    versions = _versions(spark, f"{out}/state")
    cols = [F.col(c) for c in base.columns]
    if not versions:
        return base.select(*cols, F.lit(0).cast("bigint").alias("fixes_applied"))
    state = spark.read.parquet(versions[max(versions)])
    joined = base.join(state.select("listing_id", *[F.col(c).getField("v").alias(f"_fix_{c}") for c in FIXABLE_COLUMNS],
                                    "fixes_applied"), "listing_id", "left")
    merged = [F.coalesce(F.col(f"_fix_{c}"), F.col(c)).alias(c) if c in FIXABLE_COLUMNS else F.col(c)
              for c in base.columns]
    return joined.select(*merged, F.coalesce(F.col("fixes_applied"), F.lit(0)).cast("bigint").alias("fixes_applied"))


def stream_listing_fixes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the corrections stream, then write and return the corrected listings."""
    out = out or work_dir(spark, "fixes-stream", key_of(root))
    source, pattern = table_files(spark, root, "listing_fixes")
    merge_stream(spark, source, out, pattern=pattern)
    corrected = corrected_listings(spark, read_table(spark, root, "listings"), out)
    run = new_run(spark, f"{out}/corrected")
    corrected.write.parquet(f"{run}/listings")
    finish_run(spark, run)
    return spark.read.parquet(f"{run}/listings")
