"""Export files: decoding, header check, record validation and staging."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerspark.layout import LEDGER_SCHEMA
from ledgerspark.plans import exports as E
from ledgerspark.sources import exports as X
from tests.brute import stage_file
from tests.sql_check import normalized

EXPORT_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _files(spark, named: dict[str, bytes]):
    when = dt.datetime(2024, 1, 1)
    rows = [(p, when + dt.timedelta(days=i), len(c), bytearray(c)) for i, (p, c) in enumerate(named.items())]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


# A small dirty export: accents, null tokens, a quoted field with quotes and a pipe.
DIRTY = ('Ano|Negocio|Linea|Nombre Cia|Vr_Ene_SUM\r\n'
         '2019|0007|003|Compañía|1.5\r\n'
         '2020|NULL|074|null|null\r\n'
         '2021||001|""|\r\n'
         '2022|0001|002|"a ""q"" | b"|2\r\n').encode("latin-1")


def test_dirty_file_stages(spark):
    staged = E.stage_exports(_files(spark, {"/in/dirty.csv": DIRTY}))
    got = [tuple(r) for r in staged.select("Ano", "Negocio", "Linea", "Nombre_Cia", "Vr_Ene_SUM").collect()]
    assert sorted(got) == [(2019, "0007", "003", "Compania", 1.5), (2020, None, "074", None, None),
                           (2021, None, "001", None, None), (2022, "0001", "002", 'a "q" | b', 2.0)]
    assert staged.schema == LEDGER_SCHEMA


@pytest.mark.parametrize("bad,reason", [
    ("2023|0001|002|x|1,5\r\n", "bad_number"),
    ("2023|0001|002|x|1|extra\r\n", "field_count"),
    ("2023|0001|002\r\n", "field_count"),
    ("20x3|0001|002|x|1\r\n", "bad_number"),
    ("2019.0|0001|002|x|1\r\n", "bad_number"),
    ("99999999999|0001|002|x|1\r\n", "bad_number"),
])
def test_malformed_record_rejects_file(spark, bad, reason):
    files = _files(spark, {"/in/good.csv": DIRTY, "/in/bad.csv": DIRTY + bad.encode("latin-1")})
    parsed = X.parse_exports(files)
    status = {r.file.path: (r.malformed > 0, r.reason) for r in X.file_status(parsed).collect()}
    assert status == {"/in/good.csv": (False, None), "/in/bad.csv": (True, reason)}
    bad_rows = X.malformed_records(parsed).collect()
    assert [(r.path, r.record_no, r.reason) for r in bad_rows] == [("/in/bad.csv", 5, reason)]
    assert bad_rows[0].raw == bad.rstrip("\r\n")
    assert E.stage_exports(files).count() == 4


def test_quoted_line_break_is_one_record(spark):
    text = ('Ano|Nivel9|Vr_Ene_SUM\n2020|"first line\r\nsecond | line"|3\n2021|plain|4\n').encode("latin-1")
    staged = E.stage_exports(_files(spark, {"/in/multi.csv": text}))
    got = sorted(tuple(r) for r in staged.select("Ano", "Nivel9", "Vr_Ene_SUM").collect())
    assert got == [(2020, "first line\r\nsecond | line", 3.0), (2021, "plain", 4.0)]


def test_decode_is_byte_for_byte(spark):
    raw = bytes(range(256))
    text = E.X.decode_exports(_files(spark, {"/in/all.bin": raw})).first().text
    assert len(text) == 256 and text == raw.decode("latin-1")


def test_utf8_file_comes_out_as_mojibake(spark):
    text = E.X.decode_exports(_files(spark, {"/in/u.csv": "Perú".encode("utf-8")})).first().text
    assert text == "PerÃº"


def test_header_check(spark):
    header = "Ano|Nombre Cia|Pais Territorio Negocio|Extra Col|Vr_Ene_SUM\r\n1|a|b|c|1\r\n".encode("latin-1")
    row = X.header_check(_files(spark, {"/in/h.csv": header})).first()
    assert row.header_fields == 5
    assert row.spaced_names == ["Nombre Cia", "Pais Territorio Negocio", "Extra Col"]
    assert row.extra == ["Extra_Col"]
    assert "Negocio" in row.missing and "Nombre_Cia" not in row.missing and len(row.missing) == 33


def test_write_utf8_copies(spark, scratch):
    out = os.path.join(scratch, "utf8-copies")
    files = _files(spark, {"/in/x/../dirty.csv": DIRTY})
    E.write_utf8_copies(X.decode_exports(files), out)
    (folder,) = [d for d in os.listdir(out) if d.startswith("file=")]
    assert folder == "file=dirty.csv"
    (part,) = [f for f in os.listdir(os.path.join(out, folder)) if f.endswith(".txt")]
    with open(os.path.join(out, folder, part), encoding="utf-8", newline="") as fh:
        assert fh.read().startswith("Ano|Negocio|Linea|Nombre Cia|Vr_Ene_SUM\r\n2019|0007|003|Compañía|1.5")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stage_matches_python_csv_reader(spark, request, which):
    tables = request.getfixturevalue(which)
    exports = E.read_exports(spark, tables)
    expected_rows, expected_bad, expected_rejected = [], [], 0
    for r in exports.select("path", "content").collect():
        rejected, rows, bad = stage_file(bytes(r.content))
        expected_rejected += rejected
        expected_bad += [(r.path, *b) for b in bad]
        if not rejected:
            expected_rows += rows
    got = [tuple(r) for r in E.ledger_stage(spark, tables).collect()]
    assert normalized(got) == normalized(expected_rows)
    bad = [tuple(r) for r in E.export_record_validation(spark, tables).collect()]
    assert sorted(bad) == sorted(expected_bad)
    count = E.staged_row_count(spark, tables).first()
    assert (count.staged_rows, count.files_rejected) == (len(expected_rows), expected_rejected)
    assert count.files_read == exports.count()


def test_stage_writes_zstd_and_skips_complete_output(spark, scratch, sf0001):
    out = os.path.join(scratch, "staged-skip")
    rejects = os.path.join(scratch, "staged-rejects")
    exports = E.read_exports(spark, sf0001)
    first = E.stage_exports(exports, output=out, rejects=rejects)
    n = first.count()
    parts = [f for _, _, files in os.walk(out) for f in files if f.endswith(".parquet")]
    assert parts and all(".zstd." in f for f in parts)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    # A complete output is reused: staging an empty source returns it unchanged.
    empty = exports.limit(0)
    assert E.stage_exports(empty, output=out).count() == n
    # Forcing re-reads the source.
    assert E.stage_exports(empty, output=out, force=True).count() == 0
    rejected = spark.read.parquet(os.path.join(rejects, "files")).collect()
    assert all(r.reason in ("field_count", "bad_number") for r in rejected)


def test_interrupted_output_is_not_complete(spark, scratch):
    from ledgerspark.sources.tables import is_complete
    path = os.path.join(scratch, "half-written")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.parquet"), "wb") as fh:
        fh.write(b"partial")
    assert not is_complete(spark, path)


def test_restatement_keeps_newest_file_per_key(spark):
    head = "Ano|Cia|Negocio|Linea|Objeto|Pais Territorio Negocio|Nivel1|Vr_Ene_SUM\r\n"
    old = (head + "2023|01|0001|001|A|CO|X|1\r\n2023|01|0001|001|B|CO|X|2\r\n"
           "2023|01|0001|001|C|CO|NULL|3\r\n").encode("latin-1")
    new = (head + "2023|01|0001|001|A|CO|X|10\r\n2023|01|0001|001|A|CO|X|11\r\n"
           "2023|01|0001|001|C|CO||30\r\n2023|01|0001|001|D|CO|X|40\r\n").encode("latin-1")
    files = _files(spark, {"/in/2023.csv": old, "/in/2023_r1.csv": new})
    current = E.restate(E.stage_exports(files, with_source=True))
    got = sorted((r.Objeto, r.Vr_Ene_SUM) for r in current.collect())
    # A and C are replaced (C's null level matches null), B stays, D is new.
    assert got == [("A", 10.0), ("A", 11.0), ("B", 2.0), ("C", 30.0), ("D", 40.0)]


def test_empty_and_header_only_files(spark):
    files = _files(spark, {"/in/empty.csv": b"", "/in/header.csv": b"Ano|Negocio\r\n"})
    assert X.file_status(X.parse_exports(files)).count() == 0
    assert E.stage_exports(files).count() == 0


def test_files_from_a_folder(spark, scratch):
    from ledgerspark.sources.tables import read_files, read_staged_ledger
    folder = os.path.join(scratch, "landed-exports", "2019")
    os.makedirs(folder)
    with open(os.path.join(folder, "dirty.csv"), "wb") as fh:
        fh.write(DIRTY)
    staged_dir = os.path.join(scratch, "landed-staged")
    with pytest.raises(FileNotFoundError):
        read_staged_ledger(spark, staged_dir)
    E.stage_exports(read_files(spark, os.path.dirname(folder), glob="*.csv"), output=staged_dir)
    assert read_staged_ledger(spark, staged_dir).count() == 4


def test_restatement_change_report(spark):
    from ledgerspark.operators.restatement import restatement_changes
    head = "Ano|Cia|Negocio|Linea|Objeto|Pais Territorio Negocio|Nivel1|Vr_Ene_SUM|Vr_Feb_SUM\r\n"
    v1 = (head + "2023|01|0001|001|A|CO|X|1|5\r\n2023|01|0001|001|B|CO|X|2|2\r\n").encode("latin-1")
    v2 = (head + "2023|01|0001|001|A|CO|X|1|6\r\n2023|01|0001|001|A|CO|X|1|0\r\n"
          "2023|01|0001|001|B|CO|X|2|2\r\n").encode("latin-1")
    v3 = (head + "2023|01|0001|001|A|CO|X|4|6\r\n2023|01|0001|001|C|CO|X|9|9\r\n").encode("latin-1")
    files = _files(spark, {"/in/v1.csv": v1, "/in/v2.csv": v2, "/in/v3.csv": v3})
    out = restatement_changes(E.stage_exports(files, with_source=True))
    got = sorted((r.Objeto, r.previous_path, r.latest_path, r.MES, r.previous_amount, r.latest_amount)
                 for r in out.collect())
    # A: v2 holds Ene 1+1=2, Feb 6+0=6; v3 holds 4 and 6, so only January changed.
    # B: v1 and v2 agree. C: one file only.
    assert got == [("A", "/in/v2.csv", "/in/v3.csv", "ENERO", 2.0, 4.0)]


def test_separator_character_in_an_amount_is_a_bad_number(spark):
    text = "Ano|Vr_Ene_SUM|Vr_Feb_SUM\r\n2020|1\x1f2|3\r\n".encode("latin-1")
    parsed = X.parse_exports(_files(spark, {"/in/sep.csv": text}))
    assert [(r.reason, r.record_no) for r in X.malformed_records(parsed).collect()] == [("bad_number", 1)]


# Made-up records with quotes in odd places: inside a field, after a closing quote, never closed.
STRAY_QUOTES = [
    '2020|pipe 5"|1\r\n2021|b|2\r\n2022|c|3\r\n',
    '2020|"a"bc|1\r\n2021|"a"b"c"|2\r\n',
    '2020|"a ""q"" | b"x|1\r\n2021|""|2\r\n2022|""""|3\r\n',
    '2020|a|1\r\n2021|"never closed|2\r\n2022|c|3\r\n',
    '"2020|a|1\r\n2021|b|2\r\n',
    '2020|a|1\r\n\r\n2021||\r\n|"x\r\n\r\ny"|4',
]


@pytest.mark.parametrize("body", STRAY_QUOTES)
def test_stray_quotes_match_python_csv_reader(spark, body):
    content = ("Ano|Nivel9|Vr_Ene_SUM\r\n" + body).encode("latin-1")
    files = _files(spark, {"/in/quotes.csv": content})
    _, rows, bad = stage_file(content)
    parsed = X.parse_exports(files)
    assert sorted((r.record_no, r.reason, r.fields) for r in X.malformed_records(parsed).collect()) == bad
    good = parsed.where("reason is null").select(*LEDGER_SCHEMA.fieldNames())
    assert normalized([tuple(r) for r in good.collect()]) == normalized(rows)


def test_records_of_one_file_are_parsed_by_many_tasks(spark):
    letters = random.Random(0)
    text = "Ano|Nivel9|Vr_Ene_SUM\r\n" + "".join(f"2020|{letters.randbytes(30).hex()}|1.5\r\n" for _ in range(100_000))
    files = _files(spark, {"/in/large.csv": text.encode("latin-1")})
    parsed = X.parse_exports(files)
    tasks = parsed.groupBy(F.spark_partition_id()).agg(F.count("Nivel9").alias("rows")).collect()
    assert len(tasks) > 1 and sum(r.rows for r in tasks) == 100_000


def test_jobs_keep_their_outputs(spark, sf0001):
    first, second = (E.ledger_stage(spark, sf0001).inputFiles() for _ in range(2))
    assert first == second and all(".zstd." in f for f in first)
    merged = [E.export_restatement_upsert(spark, sf0001).inputFiles() for _ in range(2)]
    assert merged[0] == merged[1]


def test_year_summary_counts_the_staged_rows(spark, sf0001):
    rows = E.ledger_stage(spark, sf0001).collect()
    got = {r["Ano"]: tuple(r)[1:] for r in E.staged_ledger_year_summary(spark, sf0001).collect()}
    assert got == {year: (len(own), len({r["Cia"] for r in own} - {None}), len({tuple(r[f"Nivel{n}"] for n in range(1, 10)) for r in own}))
                   for year in {r["Ano"] for r in rows} for own in [[r for r in rows if r["Ano"] == year]]}


def test_encoding_repair(spark, odd):
    def expected(content):
        if content.isascii():
            return "ascii", content, 0
        try:
            text = content.decode("utf-8").removeprefix("\ufeff")
        except UnicodeDecodeError:
            return "latin-1", content, 0
        return "utf-8", text.encode("latin-1", "replace"), sum(ord(c) > 255 for c in text)

    # Contents made up for this test.
    made = [b"", b"a|b\r\n", "Perú\r\n".encode(), "Perú".encode("latin-1"), "\ufeffa\ufeff€😀ñ?".encode(), b"\xed\xa0\x80", b"\xc0\xaf", b"\x80"]
    files = spark.createDataFrame([(str(k), bytearray(c)) for k, c in enumerate(made)], "path string, content binary")
    for given, got in ((files, X.repair_encoding(files)),
                       (E.read_exports(spark, odd), E.export_encoding_repair(spark, odd))):
        want = sorted((r["path"], *expected(bytes(r["content"]))) for r in given.collect())
        assert sorted((r["path"], r["encoding"], bytes(r["content"]), r["replaced"]) for r in got.collect()) == want


def test_open_schema_keeps_every_column(spark, scratch):
    # Made-up files whose headers differ; one repeats a name and one is rejected.
    files = _files(spark, {
        "/a.csv": "Ano|Cost Centre|ratio|note|note\r\n2020|0012|1|ña|x\r\n2021|7|NULL||y\r\n".encode("latin-1"),
        "/b.csv": b"ratio|Ano|NOTE|big|none\r\n-2.50|2020|5|9223372036854775808|\r\n",
        "/c.csv": b"Ano|bad\r\n2020|1|2\r\n", "/d.csv": b"Ano|header only\r\n"})
    out = os.path.join(scratch, "open-schema")
    report = {r[0]: tuple(r)[1:] for r in E.stage_open_schema(files, out).collect()}
    assert report == {
        "Ano": (3, 0, "bigint", "int"), "Cost_Centre": (2, 1, "string", "string"), "ratio": (2, 0, "double", "double"),
        "note": (1, 0, "string", "string"), "NOTE": (1, 0, "bigint", "bigint"), "big": (1, 0, "double", "double"),
        "none": (0, 0, "string", "string"), "header_only": (0, 0, "string", "string")}
    rows = spark.read.parquet(f"{out}/ledger")
    assert rows.columns[:len(LEDGER_SCHEMA)] == LEDGER_SCHEMA.names
    got = rows.select("Ano", "Cost_Centre", "ratio", "note_2", "NOTE", "big").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(2020, "0012", 1.0, "na", None, None), (2021, "7", None, None, None, None), (2020, None, -2.5, None, 5, 2.0**63)], key=str)


def test_staged_years_are_read_alone(spark, scratch):
    staged = E.stage_exports(_files(spark, {"/in/dirty.csv": DIRTY}), os.path.join(scratch, "by-year"))
    assert staged.schema == LEDGER_SCHEMA and staged.count() == 4
    year = staged.where("Ano = 2020")
    assert "PartitionFilters: [isnotnull(Ano" in year._jdf.queryExecution().toString()
    assert {os.path.basename(os.path.dirname(f)) for f in year.inputFiles()} >= {"Ano=2020"}
    none = E.stage_exports(_files(spark, {"/x.csv": b"Ano|Cia\r\n"}), os.path.join(scratch, "no-years"))
    assert none.schema == LEDGER_SCHEMA and none.count() == 0
