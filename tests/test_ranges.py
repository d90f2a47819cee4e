"""Export files read in ranges of bytes give the same records as whole."""

from __future__ import annotations

import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import exports as E
from ledgerspark.plans.full_run import stage_archives
from ledgerspark.sources import archives as A
from ledgerspark.sources import exports as X
from ledgerspark.sources import ranges
from ledgerspark.sources.tables import read_files, read_table


def landed(folder, contents):
    os.makedirs(folder)
    for k, content in enumerate(contents):
        with open(os.path.join(folder, f"{k:05d}.csv"), "wb") as file:
            file.write(content)
    return folder


@pytest.mark.parametrize("size", [5, 40])
def test_records_of_random_quotes_and_breaks(spark, scratch, size):
    lot = random.Random(size)
    texts = ["".join(lot.choice('aé|""\n\n\r|') for _ in range(lot.randint(0, 80))).encode("latin-1") for _ in range(60)]
    files = read_files(spark, landed(os.path.join(scratch, f"ranges-{uuid.uuid4().hex}"), texts))
    whole = files.select("path", F.posexplode(X.split_records(X.decode_latin1(F.col("content")))).alias("record_no", "raw"))
    parts = ranges.read_ranges(ranges.survey(files.drop("content"), size))
    assert parts.groupBy(F.spark_partition_id()).count().count() > 8
    assert sorted(map(tuple, parts.drop("start").collect())) == sorted(map(tuple, whole.collect()))


def test_staged_ledger_is_the_same(spark, scratch, sf0001, monkeypatch):
    contents = [bytes(r[0]) for r in E.read_exports(spark, sf0001).select("content").collect()]
    files = read_files(spark, landed(os.path.join(scratch, f"ranges-{uuid.uuid4().hex}"), contents))
    monkeypatch.setattr(ranges.survey, "__defaults__", (3000,))
    by_range, whole = E.stage_exports(files.drop("content")), E.stage_exports(files)
    assert by_range.count() == whole.count() > 0 and by_range.exceptAll(whole).isEmpty()


def test_unpacked_archives_are_staged_in_ranges(spark, scratch, sf0001, monkeypatch):
    archives, keys = read_table(spark, sf0001, "ledger_archives"), read_table(spark, sf0001, "archive_keys")
    monkeypatch.setattr(ranges.survey, "__defaults__", (5000,))
    monkeypatch.setattr(A, "PIECE_BYTES", 100)
    unpacked = A.unpack_to(archives, keys, os.path.join(scratch, f"members-{uuid.uuid4().hex}"))
    extracted = A.extract(archives, keys)
    assert {tuple(r) for r in unpacked.select("path", "member", "status").collect()} == {
        tuple(r) for r in extracted.select("path", "member", "status").collect()}
    members = unpacked.where("status = 'ok'").select(F.col("file").alias("path"), "length")
    staged, want = E.stage_exports(members), stage_archives(archives, keys)
    assert staged.count() == want.count() > 0 and staged.exceptAll(want).isEmpty()
