"""Reading the input tables and writing the staged ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, compression: str = "zstd") -> None:
    """Write ``df`` as compressed Parquet (zstd by default; Spark's own default is snappy)."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists).

    The marker is written last by the commit protocol, so an interrupted write
    never looks complete. Checked through the Hadoop file system so it works
    on any storage Spark can write to.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")))


def keep_rows(df: DataFrame, condition, columns: list | None = None) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds, selected through a generator.

    Catalyst pushes a ``filter`` on a computed column below the projection
    that computes it and substitutes the expression into the predicate; for
    costly per-row work (parsing a whole file, verifying a MAC) that repeats
    the work once for every use of the column. A generator's output cannot be pushed
    through, so the work is done once and rows are kept or dropped after it.
    """
    cols = [F.col(f"`{c}`") if isinstance(c, str) else c for c in (columns or df.columns)]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def read_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files under ``folder`` as ``path, modification_time, length, content`` (Spark's binaryFile source).

    This is the shape of the delivered-file tables, so export files or
    encrypted deliveries landed in a folder go through the same jobs. Drop
    ``content`` to stage export files that are too large for a row.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).withColumnRenamed("modificationTime", "modification_time")


def read_staged_ledger(spark: SparkSession, path: str, with_source: bool = False,
                       layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The staged ledger at ``path``, with each row's file if it was staged so; raises if no complete output is there."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"no complete staged ledger at {path}; stage the exports first")
    schema = T.StructType([*layout.schema.fields])
    if with_source:
        schema.add("path", "string").add("modification_time", "timestamp").add("record_no", "long")
    return spark.read.schema(schema).parquet(path).select(*schema.names)
