"""Jobs over the delivered export files (table ``ledger_exports``)."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.functions.text import fold_accents
from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout
from ledgerspark.operators.cleaning import infer_types
from ledgerspark.operators.restatement import latest_by_key, restatement_changes
from ledgerspark.session import checkpoint_dir
from ledgerspark.sources import exports as X
from ledgerspark.sources.tables import is_complete, read_staged_ledger, read_table, write_parquet

#: Version of the parsing and cleaning rules; raise it with any change to the staged rows.
RULES = 3


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_exports")


def export_decode_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file decoded from Latin-1, byte for byte."""
    return X.decode_exports(read_exports(spark, tables_dir))


def export_encoding_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file in the Latin-1 encoding that staging expects."""
    return X.repair_encoding(read_exports(spark, tables_dir))


def write_utf8_copies(decoded: DataFrame, out_dir: str) -> None:
    """Write each decoded file as UTF-8 text under ``out_dir/file=<name>/``.

    The output name is the file's base name with every character outside
    ``[A-Za-z0-9._-]`` replaced, so no input path can escape ``out_dir``.
    """
    name = F.regexp_replace(F.regexp_extract(F.col("path"), r"([^/\\]*)$", 1), r"[^A-Za-z0-9._-]", "_")
    (decoded.select(name.alias("file"), "text").repartition("file")
     .write.mode("overwrite").partitionBy("file").text(out_dir))


def export_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's header against the 37 documented ledger columns."""
    return X.header_check(read_exports(spark, tables_dir))


def output_folder(exports: DataFrame, job: str) -> str:
    """Folder in the session's checkpoint folder for a job's output over exactly these files.

    Its name holds a hash of all paths, times and contents, so a rerun over the
    same files finds the earlier output and any other set of files gets its own.
    So does another version of the parsing rules.
    """
    file = F.xxhash64(*exports.columns).cast("decimal(38,0)")
    total = exports.agg(F.xxhash64(F.lit(RULES), F.count(F.lit(1)), F.sum(file))).first()[0]
    return os.path.join(checkpoint_dir(exports.sparkSession), f"{job}-{total & (2**64 - 1):016x}")


def export_record_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed data record of the delivered files, with its reason.

    The records are also kept with their raw text, as a table in the checkpoint folder.
    """
    exports = read_exports(spark, tables_dir)
    folder = output_folder(exports, "malformed-records")
    if not is_complete(spark, folder):
        write_parquet(X.malformed_records(X.parse_exports(exports)), folder)
    return spark.read.parquet(folder).select("path", "record_no", "reason", "fields")


def stage_exports(exports: DataFrame, output: str | None = None, force: bool = False,
                  rejects: str | None = None, with_source: bool = False,
                  layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Stage export files into the cleaned, typed ledger.

    With ``output``, the staged rows are written there as zstd Parquet, a folder
    for each year, so that a report on some years reads only theirs, unless
    a complete staged output already exists (its commit marker is present),
    in which case it is read back; ``force`` re-reads the source and rewrites,
    keeping no intermediate copy. ``rejects`` receives one row per rejected
    file with its reason under ``rejects/files``, and the malformed records with
    their raw text under ``rejects/records``. The files are parsed once for all
    outputs. Returns the staged ledger.
    """
    spark = exports.sparkSession
    if output and not force and is_complete(spark, output):
        return read_staged_ledger(spark, output, with_source, layout)
    parsed = X.parse_exports(exports, layout)
    if not output and not rejects:
        return X.accepted_records(parsed, with_source, layout)
    parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rejects:
            write_parquet(X.rejected_files(parsed).select("path", "reason", "malformed"),
                          os.path.join(rejects, "files"))
            write_parquet(X.malformed_records(parsed), os.path.join(rejects, "records"))
        if output:
            staged = X.accepted_records(parsed, with_source, layout)
            # Rows of a year are put together, so that it has few files; a large year is spread over several tasks.
            write_parquet(staged.hint("rebalance", layout.year), output, partition_by=[layout.year])
    finally:
        parsed.unpersist()
    return read_staged_ledger(spark, output, with_source, layout) if output else X.accepted_records(parsed, with_source, layout)


def staged_with_source(exports: DataFrame) -> DataFrame:
    """The staged ledger with each row's file, staged once for the same files."""
    folder = output_folder(exports, "staged-ledger")
    return stage_exports(exports, os.path.join(folder, "ledger"), rejects=os.path.join(folder, "rejected"),
                         with_source=True)


def ledger_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted export file's records as the cleaned, typed ledger."""
    return staged_with_source(read_exports(spark, tables_dir)).select(*DEFAULT_LAYOUT.columns)


def column_names(names: list[str], taken: list[str]) -> dict[str, str]:
    """A name for each undocumented column in a table, where names are told apart whatever their case."""
    used, out = {t.lower() for t in taken}, {}
    for name in sorted(names):
        own, n = name or "unnamed", 2
        while own.lower() in used:
            own, n = f"{name or 'unnamed'}_{n}", n + 1
        used.add(own.lower())
        out[name] = own
    return out


def stage_open_schema(exports: DataFrame, output: str, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Stage the accepted export files with every column that they carry; returns a row for each column.

    The staged rows go to ``output/ledger``: the documented columns as always,
    and each other one in the type that all of its values fit, so that none is
    lost. The result has the columns ``column_name, filled, leading_zeros,
    inferred_type, staged_type``, also for columns that hold no value.
    """
    spark = exports.sparkSession
    parsed = X.parse_exports(exports, layout, all_columns=True).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(X.accepted_records(parsed, layout=layout), f"{output}/texts")
        rejected = X.file_status(parsed).where("malformed > 0").select("file")
        headers = exports.select(X.file_id(exports), F.explode(X.header_names(X.header_record(F.col("content")))).alias("column_name"))
        write_parquet(headers.join(rejected, "file", "left_anti").select("column_name").distinct(), f"{output}/columns")
    finally:
        parsed.unpersist()
    rows = spark.read.parquet(f"{output}/texts")
    found = infer_types(rows.select(F.explode("texts").alias("column_name", "value")))
    documented = F.create_map(*(F.lit(x) for f in layout.schema.fields for x in (f.name, f.dataType.simpleString())))
    report = (spark.read.parquet(f"{output}/columns").join(found, "column_name", "left")
              .fillna(0, ["filled", "leading_zeros"]).fillna("string", ["inferred_type"])
              .withColumn("staged_type", F.coalesce(F.try_element_at(documented, "column_name"), "inferred_type")))
    write_parquet(report, f"{output}/report")
    report = spark.read.parquet(f"{output}/report")

    others = {r["column_name"]: r["staged_type"] for r in report.collect() if r["column_name"] not in layout.columns}
    names = column_names(list(others), layout.columns)
    text = lambda c: F.try_element_at("texts", F.lit(c))
    write_parquet(rows.select(*layout.columns, *(
        (fold_accents(text(c)) if kind == "string" else text(c).cast(kind)).alias(names[c])
        for c, kind in sorted(others.items()))), f"{output}/ledger")
    return report


def export_open_schema_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the accepted export files with the type that its values fit, staged under that type."""
    exports = read_exports(spark, tables_dir)
    return stage_open_schema(exports, output_folder(exports, f"open-schema-{uuid.uuid4().hex}"))


def staged_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows staged, files read and files rejected, in one row."""
    exports = read_exports(spark, tables_dir)
    # Files with the same path, time and content are one file to the parser, but each is counted.
    copies = exports.groupBy(F.struct("path", "modification_time", F.xxhash64("content").alias("content_hash"))
                             .alias("file")).agg(F.count(F.lit(1)).alias("copies"))
    status = X.file_status(X.parse_exports(exports))
    return copies.join(status, "file", "left").agg(
        F.coalesce(F.sum(F.when(F.col("malformed") == 0, F.col("records"))), F.lit(0)).cast("bigint")
        .alias("staged_rows"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("files_read"),
        F.coalesce(F.sum(F.when(F.col("malformed") > 0, F.col("copies"))), F.lit(0)).alias("files_rejected"))


def staged_ledger_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, companies and account paths of each staged year, to spot a delivery that lost rows."""
    levels = [f"Nivel{n}" for n in range(1, 10)]
    return ledger_stage(spark, tables_dir).groupBy(DEFAULT_LAYOUT.year).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Cia").alias("companies"),
        F.count_distinct(F.struct(*levels)).alias("accounts"))


def restate(staged: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The current ledger: per natural key, the rows of the newest file holding it."""
    current = latest_by_key(staged, layout=layout)
    return current.select(*layout.columns)


def export_restatement_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ledger from all exports, re-issued rows replacing earlier ones by natural key.

    The merged ledger is a table that a rerun without new files leaves as it is.
    """
    exports = read_exports(spark, tables_dir)
    output = output_folder(exports, "current-ledger")
    if not is_complete(spark, output):
        write_parquet(restate(staged_with_source(exports)), output)
    return spark.read.parquet(output)


def restatement_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly amounts changed by re-issued exports: previous and latest file per natural key."""
    return restatement_changes(staged_with_source(read_exports(spark, tables_dir)))
