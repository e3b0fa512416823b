"""Continuous ingest of column-major JSON listing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from abode.schema import INGESTED_SCHEMA, LISTING_JSON_SCHEMA
from abode.session import key_of, work_dir
from abode.sources.column_json import document_rows, quarantined_documents
from abode.streaming.common import file_cap, once, read_batches, run_available, table_files, write_batch


def ingest_stream(
    spark: SparkSession, source: str, out: str, pattern: str = "*.parquet",
    max_files: int | None = None,
) -> None:
    """Ingest documents arriving under ``source`` into ``out``/listings, with
    unreadable ones in ``out``/quarantine. A file delivered again (same name
    and body) is dropped by checkpointed state, even across restarts."""
    docs = (
        spark.readStream.schema(LISTING_JSON_SCHEMA).option("pathGlobFilter", pattern)
        .options(**file_cap(max_files)).parquet(source)
        .withColumn("_digest", F.sha2(F.col("body"), 256))
        .dropDuplicates(["file_name", "_digest"])
        .drop("_digest")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(quarantined_documents(batch), f"{out}/quarantine", batch_id)
        write_batch(document_rows(batch, drop_redeliveries=False), f"{out}/listings", batch_id)

    run_available(docs.writeStream.foreachBatch(once(handle)), f"{out}/_checkpoint")


def stream_listing_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the ingest stream over the delivered documents and return the rows."""
    out = out or work_dir(spark, "json-stream", key_of(root))
    source, pattern = table_files(spark, root, "listing_json")
    ingest_stream(spark, source, out, pattern=pattern)
    return read_batches(spark, f"{out}/listings", INGESTED_SCHEMA)
