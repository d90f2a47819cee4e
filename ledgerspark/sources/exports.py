"""Delivered ledger export files: decode, split, validate and type them.

An export is one pipe-separated Latin-1 text file with a header record. Files
arrive as rows ``(path, modification_time, length, content)`` (the layout of
Spark's ``binaryFile`` source). A quote at the start of a field opens a quoted
field, which may hold ``|`` and line breaks, with ``""`` for a quote; one that
is never closed runs to the end of the file. Any other quote is an ordinary
character. ``NULL``, ``null``, an empty field or ``""`` mean missing.

Only cutting a file into records happens file by file, or range by range for
files too large for one task. The records are then dealt out to all tasks, so one
large file is checked and typed in parallel.
The expressions use possessive quantifiers: matching is linear and doesn't
recurse, however long a record is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerspark.functions.text import fold_accents, null_tokens
from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout
from ledgerspark.session import checkpoint_dir
from ledgerspark.sources.ranges import read_ranges, survey
from ledgerspark.sources.tables import keep_rows, write_parquet

# The quoted start of a field, up to its closing quote or the end of the text.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
# One record: fields joined by separators, up to a line feed or the end.
RECORD_PATTERN = rf'((?:{QUOTED})?+[^|\n]*+(?:\|(?:{QUOTED})?+[^|\n]*+)*+)(?:\n|\z)'
HEADER_PATTERN = rf'\A[\r\n]*+{RECORD_PATTERN}'
# One field of a record, at its start or after a separator.
FIELD_PATTERN = rf'(?:^|(?<=\|))((?:{QUOTED})?+[^|]*+)'
# What a field with a quoted start holds: the quoted text and what follows it.
QUOTED_FIELD = r'\A"([^"]*+(?:""[^"]*+)*+)(?:"|\z)([^|]*+)'
# A plain decimal: optional minus, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER = r"^-?[0-9]+\z"


def decode_latin1(content: Column) -> Column:
    """Bytes to text, each byte becoming the character with that code point."""
    return F.decode(content, "ISO-8859-1")


def decode_exports(exports: DataFrame) -> DataFrame:
    """``(path, text)`` per file; UTF-8 files come out as mojibake, unrepaired."""
    return exports.select("path", decode_latin1(F.col("content")).alias("text"))


def split_records(text: Column) -> Column:
    """Array of the records of a text, quoted line breaks kept, a final CR removed, blanks dropped."""
    recs = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    recs = F.transform(recs, lambda r: F.regexp_replace(r, r"\r\z", ""))
    return F.filter(recs, lambda r: r != F.lit(""))


def unquote(field: Column) -> Column:
    """The text of a field: a quoted start without its quotes, and all that follows it."""
    inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of the texts of a record's fields; most records hold no quote and are simply split."""
    quoted = F.transform(F.regexp_extract_all(record, F.lit(FIELD_PATTERN), 1), unquote)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, r"\|", -1))


def header_names(names: Column) -> Column:
    """Header names with each space turned to an underscore."""
    return F.transform(names, lambda h: F.replace(h, F.lit(" "), F.lit("_")))


def file_id(exports: DataFrame) -> Column:
    """What identifies a delivered file: its path, modification time and a hash of its content, or of its length."""
    time = F.col("modification_time") if "modification_time" in exports.columns else F.lit(None).cast("timestamp")
    held = "content" if "content" in exports.columns else "length"
    return F.struct("path", time.alias("modification_time"), F.xxhash64(held).alias("content_hash")).alias("file")


def read_records(exports: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per data record: ``file, record_no, raw, positions, header``.

    ``positions`` holds the place of each ledger column in that file's header,
    0 where it is missing. Files listed without their ``content`` are read from
    their path in ranges of bytes, so that one large file keeps many tasks busy.
    """
    def placed(files: DataFrame) -> DataFrame:
        return files.withColumn("positions", F.array(*[F.array_position("header", F.lit(c)).cast("int") for c in layout.columns]))

    if "content" not in exports.columns:
        folder = f"{checkpoint_dir(exports.sparkSession)}/file-ranges-{uuid.uuid4().hex}"
        write_parquet(survey(exports), folder)
        surveyed = exports.sparkSession.read.parquet(folder)
        files = exports.select(file_id(exports)).join(surveyed, F.col("file.path") == surveyed["path"])
        files = placed(files.select("file", "path", header_names(split_fields(F.col("header"))).alias("header"), "ranges.start"))
        # Each range gets its file's header by itself, so that the records of a large file stay spread out.
        ranges = files.withColumn("start", F.explode("start"))
        return (read_ranges(surveyed).where("record_no > 0").join(ranges, ["path", "start"])
                .select("file", "positions", "header", "record_no", "raw"))

    files = exports.select(file_id(exports), split_records(decode_latin1(F.col("content"))).alias("records"))
    files = placed(files.withColumn("header", header_names(split_fields(F.get("records", F.lit(0))))))
    # The outer form keeps Catalyst from deriving a filter that would cut the file a second time.
    records = files.select("file", "positions", "header", F.posexplode_outer("records").alias("record_no", "raw"))
    return (records.where("record_no > 0").withColumn("record_no", F.col("record_no").cast("bigint"))
            .repartition("file", "record_no"))


def parse_exports(exports: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT, all_columns: bool = False) -> DataFrame:
    """Every data record of the files, checked and typed.

    Columns: ``file, record_no, reason, fields, raw`` and the ledger's columns,
    accents folded. Header names are matched per file, so column order may
    differ between files; a column missing from a header is null, extra
    columns are dropped. ``reason`` is ``field_count`` for a record whose field
    count differs from the header's, else ``bad_number`` when the year is
    neither missing nor an integer or an amount neither missing nor a plain
    decimal, else null. ``raw`` is kept for malformed records only. With
    ``all_columns``, ``texts`` maps every column of the file's header, documented
    or not, to the record's text, null where that is missing; of columns with the
    same name the first counts.
    """
    rows = read_records(exports, layout).withColumn("values", split_fields(F.col("raw")))
    cells = F.transform("positions", lambda p: F.get("values", p - 1))
    rows = rows.withColumn("cells", F.transform(cells, lambda c: null_tokens(c)))
    cell = {c: F.get("cells", F.lit(i)) for i, c in enumerate(layout.columns)}
    year = cell[layout.year]
    bad_year = year.isNotNull() & (~year.rlike(INTEGER) | year.try_cast("int").isNull())
    bad_amount = F.exists(F.array(*[cell[c] for c in layout.double_columns]),
                          lambda v: v.isNotNull() & ~v.rlike(PLAIN_DECIMAL))
    reason = (F.when(F.size("values") != F.size("header"), "field_count")
              .when(bad_year | bad_amount, "bad_number"))
    typed = [(fold_accents(cell[f.name]) if isinstance(f.dataType, T.StringType)
              else cell[f.name].try_cast(f.dataType)).alias(f.name) for f in layout.schema.fields]
    if all_columns:
        named = F.filter(F.arrays_zip("header", F.transform("values", lambda c: null_tokens(c)).alias("text")),
                         lambda f, at: F.array_position("header", f["header"]) == at + 1)
        typed.append(F.when(F.size("values") == F.size("header"), F.map_from_entries(named)).alias("texts"))
    return (rows.withColumn("reason", reason)
            .select("file", "record_no", "reason", F.size("values").alias("fields"),
                    F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"), *typed))


def file_status(parsed: DataFrame) -> DataFrame:
    """Per file with data records: how many, how many malformed, and the first one's reason."""
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("malformed"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("record_no", "reason")))["reason"].alias("reason"))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files with a malformed record: ``path, modification_time, reason, malformed``."""
    return (file_status(parsed).where("malformed > 0")
            .select("file.path", "file.modification_time", "reason", "malformed"))


def accepted_records(parsed: DataFrame, with_source: bool = False,
                     layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ledger rows of the files without a malformed record, with their file and number if asked.

    The parsed records are read twice, to find the rejected files and to drop
    their rows; persist them where parsing twice costs more.
    """
    rejected = file_status(parsed).where("malformed > 0").select("file")
    source = ["file.path", "file.modification_time", "record_no"] if with_source else []
    texts = ["texts"] if "texts" in parsed.columns else []
    return parsed.join(rejected, "file", "left_anti").select(*layout.columns, *source, *texts)


def malformed_records(parsed: DataFrame) -> DataFrame:
    """Every malformed data record: ``path, record_no, reason, fields, raw``."""
    return keep_rows(parsed, F.col("reason").isNotNull(),
                     [F.col("file.path").alias("path"), "record_no", "reason", "fields", "raw"])


def header_record(content: Column) -> Column:
    """The names in a file's first record; null for a file without any."""
    first = F.regexp_replace(F.regexp_extract(decode_latin1(content), HEADER_PATTERN, 1), r"\r\z", "")
    return F.when(first != "", split_fields(first))


def header_check(exports: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each file's header against the documented ledger columns; reads only the first record."""
    names = header_record(F.col("content"))
    expected = F.array(*[F.lit(c) for c in layout.columns])
    h = exports.select("path", F.coalesce(names, F.array().cast("array<string>")).alias("raw"))
    h = h.withColumn("norm", header_names(F.col("raw")))
    return h.select(
        "path",
        F.size("raw").cast("int").alias("header_fields"),
        F.filter("raw", lambda x: x.contains(" ")).alias("spaced_names"),
        F.filter(expected, lambda c: ~F.array_contains(F.col("norm"), c)).alias("missing"),
        F.filter("norm", lambda c: ~F.array_contains(expected, c)).alias("extra"))


def repair_encoding(exports: DataFrame) -> DataFrame:
    """``path, encoding, content, replaced``: every file in Latin-1, so that UTF-8 ones don't stage garbled text.

    A UTF-8 file loses its byte-order mark, and each character that Latin-1 lacks
    becomes ``?``, counted in ``replaced``. Other files keep their bytes.
    """
    raw = F.col("content").cast("string")
    encoding = (F.when(~F.decode("content", "ISO-8859-1").rlike(r"[\x{80}-\x{FF}]"), "ascii")
                .when(F.is_valid_utf8(raw), "utf-8").otherwise("latin-1"))
    text = F.when(F.col("encoding") == "utf-8", F.regexp_replace(F.col("raw"), r"\A\x{FEFF}", ""))
    lost = r"[^\x{00}-\x{FF}]"
    return (exports.select("path", "content", encoding.alias("encoding"), raw.alias("raw")).withColumn("text", text)
            .select("path", "encoding",
                    F.coalesce(F.encode(F.regexp_replace("text", lost, "?"), "ISO-8859-1"), "content").alias("content"),
                    F.coalesce(F.regexp_count("text", F.lit(lost)), F.lit(0)).cast("bigint").alias("replaced")))
