"""Continuous staging of delivered files.

Deliveries land in a folder, as files (``landed_files``) or as Parquet rows that
hold each file's path, time and content (``landed_rows``); the jobs take either
stream. Each micro-batch is
processed with ``foreachBatch`` and written under ``batch=<id>`` with
overwrite, so when a batch is re-run after a failure (same id, same files,
as logged in the checkpoint's offset log) it replaces its own output:
every file counts exactly once however often the job stops and restarts.
Progress lives in the checkpoint folder given by the caller, which must be
shared storage on a cluster.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.layout import DEFAULT_LAYOUT
from ledgerspark.operators.facts import cost_fact
from ledgerspark.operators.restatement import latest_by_key
from ledgerspark.operators.serving import ServingStore
from ledgerspark.plans import incremental
from ledgerspark.sources import archives as A
from ledgerspark.sources import exports as X
from ledgerspark.sources.tables import write_parquet

L = DEFAULT_LAYOUT

# Schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Stream of files in ``landing`` (and its subfolders) as ``path, modification_time, length, content``."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))  # a late delivery may carry an old modification time
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (reader.load(landing)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def landed_rows(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of deliveries that other jobs write to ``landing`` as Parquet rows of the same four columns."""
    reader = (spark.readStream.schema("path string, modification_time timestamp, length bigint, content binary")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _batch_dir(root: str, part: str, batch_id: int) -> str:
    return os.path.join(root, part, f"batch={batch_id}")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, root: str, part: str, columns: list[str] | None = None) -> DataFrame:
    """Everything the stream has written to ``part`` so far."""
    df = spark.read.parquet(os.path.join(root, part))
    return df.select(*(columns or [c for c in df.columns if c != "batch"]))


# ---------------------------------------------------------------- exports
def stage_export_stream(exports: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stage export files as they land.

    Accepted files' rows go to ``output/staged`` (zstd Parquet, with their
    source path and time), rejected files with their reason to
    ``output/rejected``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = X.parse_exports(batch).persist()
        try:
            staged = X.accepted_records(parsed, with_source=True)
            write_parquet(staged, _batch_dir(output, "staged", batch_id))
            write_parquet(X.rejected_files(parsed), _batch_dir(output, "rejected", batch_id))
        finally:
            parsed.unpersist()

    return _run(exports, handle, checkpoint, available_now)


def staged_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The staged ledger written by ``stage_export_stream`` so far, in the ledger's columns."""
    return read_batches(spark, output, "staged", L.columns)


# ---------------------------------------------------------------- cost fact
def cost_fact_stream(exports: DataFrame, output: str, checkpoint: str, store: ServingStore,
                     table: str = "costos_totales_largo", available_now: bool = True) -> StreamingQuery:
    """Keep the long cost serving table current as export files land.

    Each batch stages its files by year, then recomputes the cost fact of the
    years those files touch from every staged file (the newest file per natural
    key wins), and replaces exactly those years in the serving table; a year
    left without cost rows goes. A batch reads the touched years only.
    """
    source = [T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType())]
    schema = T.StructType(L.schema.fields + source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = X.parse_exports(batch).persist()
        try:
            staged = X.accepted_records(parsed, with_source=True)
            write_parquet(staged, _batch_dir(output, "staged", batch_id), partition_by=[L.year])
            write_parquet(X.rejected_files(parsed), _batch_dir(output, "rejected", batch_id))
        finally:
            parsed.unpersist()
        landed = spark.read.schema(schema).parquet(_batch_dir(output, "staged", batch_id))
        # Fiscal years, so a few dozen values at most.
        years = [r[0] for r in landed.select(L.year).where(F.col(L.year).isNotNull()).distinct().collect()]
        if not years:
            return
        history = spark.read.schema(schema).parquet(os.path.join(output, "staged"))
        current = latest_by_key(history.where(F.col(L.year).isin(years))).select(*L.columns)
        store.replace_years(cost_fact(current), table, years)

    return _run(exports, handle, checkpoint, available_now)


def served_cost_fact(store: ServingStore, table: str = "costos_totales_largo") -> DataFrame:
    """The served cost table in the cost fact's columns."""
    t = store.read(table)
    names = {k.lower(): k for k in (*L.cost_keys, L.period_label, L.period_value)}
    return t.select(*[F.col(c).alias(names[c]) for c in t.columns if c in names])


# ---------------------------------------------------------------- both serving tables
def serving_stream(archives: DataFrame, keys: DataFrame, state: str, checkpoint: str, store: ServingStore,
                   available_now: bool = True) -> StreamingQuery:
    """Keep both long serving tables current as encrypted deliveries land.

    Each micro-batch is an incremental run. A batch that runs again finds its
    deliveries in the register of ``state`` and counts none twice.
    """
    return _run(archives, lambda batch, _: incremental.update(batch, keys, store, state) and None, checkpoint, available_now)


# ---------------------------------------------------------------- archives
def extract_archive_stream(archives: DataFrame, keys: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Authenticate, decrypt and unzip deliveries as they land.

    Members go to ``output/members``; failed deliveries with their reason to
    ``output/quarantine``. Decrypted bytes are only kept as member rows.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        extracted = A.extract(batch, keys).persist()
        try:
            write_parquet(A.extracted_members(extracted), _batch_dir(output, "members", batch_id))
            write_parquet(A.quarantined(extracted), _batch_dir(output, "quarantine", batch_id))
        finally:
            extracted.unpersist()

    return _run(archives, handle, checkpoint, available_now)


def extracted_members(spark: SparkSession, output: str) -> DataFrame:
    """Members extracted by ``extract_archive_stream`` so far."""
    return read_batches(spark, output, "members", ["path", "member", "content"])
