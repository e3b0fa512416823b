"""Session-level helpers: checkpoint folder, scratch outputs, partition counts."""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session names (``spark.checkpoint.dir`` or one set on
    the SparkContext). Only a local-mode session without one gets a fresh
    temporary folder, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running abode jobs"
            )
        configured = tempfile.mkdtemp(prefix="abode-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/abode-{label}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared checkpoint folder for saved outputs.

    Saved models and output tables live here so that later jobs of the same
    session (scoring, streaming) can find what earlier jobs wrote.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "abode-work", *parts])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _bytes(text: str) -> int:
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    t = text.strip().lower().rstrip("b")
    return int(float(t[:-1]) * units[t[-1]]) if t and t[-1] in units else int(t)


# Upper bound on partitions of one shuffle (the count must fit a Java int, and
# millions of tasks per stage stop paying off).
MAX_PARTITIONS = 1_000_000
# Rows in a shuffle take up to this many times the size of their compressed files.
STORED_GROWTH = 8


def partitions_for(df) -> int:
    """How many partitions to cut ``df`` into for a shuffle whose partitions
    Spark cannot split later (such as range partitioning).

    The size of the plan divided by the session's advisory
    partition size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), and
    never fewer than the shuffle partition count, so each partition stays a
    bounded size however large the input grows. Catalyst multiplies the sizes
    of joined tables, so its estimate counts only up to a few times the size of
    the stored tables that the plan reads.
    """
    spark = df.sparkSession
    target = _bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"))
    floor = shuffle_partitions(spark)
    try:
        plan = df._jdf.queryExecution().optimizedPlan()
        leaves = plan.collectLeaves()
        stored = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
        size = min(int(str(plan.stats().sizeInBytes())), STORED_GROWTH * stored)
    except Exception:  # no estimate available: fall back to the floor
        return floor
    unknown = int(spark.conf.get("spark.sql.defaultSizeInBytes", str((1 << 63) - 1)))
    if size >= unknown:
        return floor
    return int(min(max(floor, -(-size // max(target, 1))), MAX_PARTITIONS))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists, checked through Hadoop so any filesystem works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def key_of(text: str) -> str:
    """A short, filesystem-safe key derived from text (e.g. an input folder)."""
    import hashlib

    return hashlib.sha1(os.path.abspath(text).encode("utf-8")).hexdigest()[:16]


# Frees the shuffle files of a finished action; only its stored result is read again.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Tables stored so far in the current ``temporary_tables`` block, if there is one.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with one session setting changed."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df, label: str, keep: bool = False):
    """Write ``df`` once to a fresh folder under the shared checkpoint folder
    and return it read back: later plans start from the stored rows instead
    of recomputing (and re-shuffling) its lineage, and survive executor loss.
    With ``keep``, the table outlives a ``temporary_tables`` block."""
    spark, temporary = df.sparkSession, _temporary.get()
    path = scratch_path(spark, label)
    if temporary is not None and not keep:
        temporary.append(path)
    with setting(spark, _FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` makes inside the block at its end.
    What is read later must be stored with ``keep``."""
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for path in made:
            fs, folder = _fs(spark, path)
            fs.delete(folder, True)


@contextlib.contextmanager
def stored_for(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for a large table that is only needed inside the block.
    The folder made here is deleted at its end."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with setting(spark, _FREE_SHUFFLES, "true"):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, folder = _fs(spark, path)
        fs.delete(folder, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def empty_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Names of the files in folder ``path`` that hold nothing. Spark's readers
    pass over them."""
    fs, hpath = _fs(spark, path)
    sizes = ((st.getPath().getName(), st.getLen()) for st in fs.listStatus(hpath) if st.isFile())
    return sorted(name for name, size in sizes if not size and name.endswith(suffix))


def new_run(spark: SparkSession, home: str) -> str:
    """A fresh folder under ``home`` for one run's outputs.

    Runs never write over earlier ones: a rerun gets a new folder, which
    becomes current once ``finish_run`` marks it complete. Names sort by time.
    """
    import datetime

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{home.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def finish_run(spark: SparkSession, run: str) -> None:
    """Mark a run folder complete."""
    fs, _ = _fs(spark, run)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run}/_COMPLETE")
    fs.create(marker, False).close()


def latest_run(spark: SparkSession, home: str) -> str | None:
    """The newest complete run folder under ``home``, or None."""
    for name in reversed(list_folders(spark, home)):
        if name.startswith("run-") and path_exists(spark, f"{home.rstrip('/')}/{name}/_COMPLETE"):
            return f"{home.rstrip('/')}/{name}"
    return None
