"""Append newly arrived feed files to a raw table, each file exactly once.

A Structured Streaming query over the stage's file listing (the binary-file
source without its ``content`` column, so no file is opened) discovers new
files and checkpoints which ones it has offered. Each micro-batch then loads
its files with the ordinary batch reader, so lineage is computed the same way
as in a one-off load.

Exactly-once under stops and replays:

* the raw table is partitioned by ``_load_batch`` (the micro-batch id) and a
  batch's rows are written by dynamic partition overwrite, so replaying a
  half-written batch replaces its partition instead of adding to it;
* before loading, the batch records its files and their load time in a
  loaded-files log (also partitioned by batch). A replay reuses that record,
  so the rows keep the same ``_loaded_at``; files already recorded by an
  earlier batch are skipped even if the stage offers them again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.feeds import qualified_root

Reader = Callable[[list[str], DataFrame], DataFrame]


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def last_partition(spark: SparkSession, path: str, column: str, known: int) -> int:
    """Newest partition of a table whose partitions are numbered without gaps, ``known`` if none follows it.

    A few lookups find it; nothing is listed.
    """
    exists = lambda number: path_exists(spark, f"{path}/{column}={number}")
    step = 1
    while exists(known + step):
        step *= 2
    low, high = known + step // 2, known + step
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if exists(middle) else (low, middle)
    return low


def write_batch_partition(df: DataFrame, path: str, batch_column: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_column=batch_id`` of ``path``, replacing only it."""
    (
        df.withColumn(batch_column, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_column)
        .parquet(path)
    )


def read_raw_table(spark: SparkSession, raw_table: str) -> DataFrame:
    """The raw table as loaded, without its load-batch partition column."""
    return spark.read.parquet(raw_table).drop("_load_batch")


def _batch_manifest(spark: SparkSession, log: str, batch_id: int, names: list[str],
                    loaded_at: dt.datetime | DataFrame | None) -> DataFrame | None:
    """(file name, load time) of the files this batch loads, recorded once per batch."""
    files = spark.createDataFrame([(n,) for n in names], "_file_name string")
    if path_exists(spark, log):
        logged = spark.read.parquet(log)
        mine = logged.where(F.col("_load_batch") == batch_id).select("_file_name", "_loaded_at")
        if not mine.isEmpty():
            return mine
        files = files.join(logged.select("_file_name"), "_file_name", "left_anti")
    if files.isEmpty():
        return None
    if isinstance(loaded_at, DataFrame):
        manifest = files.join(loaded_at.select("_file_name", "_loaded_at"), "_file_name", "left")
    else:
        when = loaded_at or dt.datetime.now().replace(microsecond=0)
        manifest = files.withColumn("_loaded_at", F.lit(when).cast("timestamp_ntz"))
    write_batch_partition(manifest, log, "_load_batch", batch_id)
    return spark.read.parquet(log).where(F.col("_load_batch") == batch_id).select("_file_name", "_loaded_at")


#: A file may arrive long after it was last modified; none is too old to load.
ANY_AGE = "36500d"


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _few_tasks(spark: SparkSession) -> str:
    return str(min(int(spark.conf.get(_LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism))


@contextmanager
def paths_listed_together(spark: SparkSession) -> Iterator[None]:
    """Look up many paths in a few tasks per core.

    By default Spark starts a task for each path, and the driver spends far
    more time and memory on these tasks than the files take to load.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, _few_tasks(spark))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def file_stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for a stream of many files.

    A file stream looks its paths up for every batch, long after it was started,
    by the settings of the session that made it.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set(_LISTING_TASKS, _few_tasks(spark))
    return own


def append_new_files(
    spark: SparkSession,
    stage_root: str,
    raw_table: str,
    checkpoint: str,
    reader: Reader,
    glob: str | None = None,
    loaded_at: dt.datetime | DataFrame | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int = 10_000,
    file_log: str | None = None,
) -> StreamingQuery:
    """Start the append job; returns the running streaming query.

    ``reader(paths, manifest)`` loads the given files with lineage, taking
    each file's load time from ``manifest``. ``loaded_at`` is the load time of
    new files: ``None`` for the batch's start time, a timestamp, or a frame of
    (``_file_name``, ``_loaded_at``) naming each file's load. A batch takes at
    most ``max_files_per_trigger`` files, as their names pass through the
    driver; the others follow in the next batches. ``trigger`` is
    passed to ``DataStreamWriter.trigger`` (default: every minute).
    """
    root = qualified_root(spark, stage_root)
    log = file_log or f"{raw_table.rstrip('/')}_files"
    names_only = file_stream_session(spark)
    # Where a file's blocks lie matters only to those who open it.
    names_only.conf.set("spark.sql.sources.ignoreDataLocality", "true")
    listing = (
        names_only.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", str(max_files_per_trigger))
    )
    if glob:
        listing = listing.option("pathGlobFilter", glob)
    files = listing.load(stage_root).select("path")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        names = [p[len(root) + 1:] for p in paths]
        manifest = _batch_manifest(spark, log, batch_id, names, loaded_at)
        if manifest is None:
            return
        wanted = {r._file_name for r in manifest.select("_file_name").collect()}
        chosen = [p for p, n in zip(paths, names) if n in wanted]
        with paths_listed_together(spark):
            rows = reader(chosen, manifest)
        write_batch_partition(rows, raw_table, "_load_batch", batch_id)

    writer = files.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 minute"}))
    return writer.start()
