"""Archives give back what was written, in whatever ranges they are read."""

from __future__ import annotations

import gzip
import io
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import warc


def rows():
    page = "<p>é</p>"
    out = [(1, "http://a/1", page), (2, "http://a/2\r\nX: y", page), (3, None, None), (4, "http://a/4", ""),
           (5, "http://a/5", "\x1f\x8b\x08 looks like a member " * 50), (None, "http://a/n", page), (7, "u", "x" * 300_000)]
    return out + [(k, f"http://b/{k}", f"page {k} " * (k % 40)) for k in range(10, 200)]


@pytest.mark.parametrize("split", [700, 32 << 20])
def test_round_trip(spark, scratch, split):
    pages = spark.createDataFrame(rows(), "page_id long, url string, html string").selectExpr("*", "1 id", "2 payload").repartition(3)
    listed = warc.write(pages, os.path.join(scratch, f"archives-{split}"))
    got = {r["record_id"]: r for r in warc.read(listed, split).collect()}
    assert listed.agg({"records": "sum"}).first()[0] == len(got) == len(rows())
    first = {}
    for k, _, html in sorted(rows(), key=lambda r: (r[0] is None, r[0] or 0)):
        record, data = got[f"urn:page:{k}"], (html or "").encode()
        assert (record["payload_bytes"], record["payload_digest"]) == (len(data), warc.digest(data))
        if data in first:
            assert (record["record_type"], record["payload"], record["refers_to"]) == ("revisit", None, f"urn:page:{first[data]}")
        else:
            first[data] = k
            assert (record["record_type"], bytes(record["payload"]), record["refers_to"]) == ("response", data, None)
    assert got["urn:page:1"]["target_uri"] == "http://a/1" and got["urn:page:2"]["target_uri"] == "http://a/2%0D%0AX: y"


def test_files_are_plain_gzip_and_damage_costs_one_record():
    records = [warc.record(f"urn:page:{k}", "u", b"x%d" % k * 99, None, "1970-01-01T00:00:00Z") for k in range(5)]
    assert gzip.decompress(b"".join(records)).count(b"WARC/1.1") == 5
    records[2] = records[2][:-20] + b"\0" * 20
    data = b"".join(records)
    found = [warc.parse(m)["record_id"] for m in warc.members(io.BytesIO(data), 0, len(data))]
    assert found == [f"urn:page:{k}" for k in (0, 1, 3, 4)]
    halves = [list(warc.members(io.BytesIO(data), a, b)) for a, b in ((0, 250), (250, 400), (400, len(data)))]
    assert len(sum(halves, [])) == 4


@pytest.mark.parametrize("read_bytes", range(300, 420, 7))
def test_members_at_every_offset_of_a_read(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    data = b"".join(warc.record(f"urn:page:{k}", "u", b"y%d" % k * (k % 9), None, "1970-01-01T00:00:00Z") for k in range(300))
    for split in (1000, len(data)):
        found = [warc.parse(m)["record_id"] for start in range(0, len(data), split)
                 for m in warc.members(io.BytesIO(data), start, start + split)]
        assert found == [f"urn:page:{k}" for k in range(300)]


def test_ranges_are_read_by_their_own_tasks(spark, scratch):
    pages = spark.createDataFrame(rows(), "page_id long, url string, html string").repartition(2)
    records = warc.read(warc.write(pages, os.path.join(scratch, "archives-tasks")), 2000)
    busy = records.groupBy(F.spark_partition_id()).count().count()
    assert busy > 4


def test_small_payloads_stay_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    kinds = warc.read(warc.write(pages, os.path.join(scratch, "small"), least_bytes=3)).select("record_type")
    assert [r[0] for r in kinds.collect()] == ["response"] * 2


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read(warc.write(none, os.path.join(scratch, "none"))).count() == 0
