"""Large export files cut into records by many tasks, each for a range of bytes.

A record may hold line breaks inside quotes, so a range can't tell by itself
whether it begins inside a quoted field. A first pass finds out, for both cases,
whether the range ends inside one and how many records begin in it. Put together
from the start of the file, that gives every range its true beginning and the
number of its first record. The second pass then cuts the records.

A range begins at the first line break from its first byte on; a task holds one
range and what its last record needs beyond it.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

# Ranges are read in Python workers, which need no installed copy of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 32 << 20
_QUOTED = r'[^"]*+(?:""[^"]*+)*+(?:"|(\Z))'  # what follows an opening quote; the group marks one without an end
_REST = rf'[^|\n]*+(?:\|(?:"{_QUOTED})?+[^|\n]*+)*+(?:\n|\Z)'
RECORD = re.compile(rf'(?:"{_QUOTED})?+{_REST}')
CONTINUED = re.compile(rf"{_QUOTED}{_REST}")


def _lines(path: str, start: int, end: int) -> tuple[str, object]:
    """The lines that begin in a range of the file, and the open file behind them."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
    file = store.open_input_file(name)
    file.seek(max(0, start - 1))
    data = file.read(end - max(0, start - 1))
    if start:  # a line begins behind a line break, which may be the byte before the range
        data = data.partition(b"\n")[2] if b"\n" in data else b""
    return (data + _line(file) if data and not data.endswith(b"\n") else data).decode("latin-1"), file


def _line(file) -> bytes:
    """The bytes up to the next line break, with it."""
    out = bytearray()
    while piece := file.read(1 << 16):
        found = piece.find(b"\n")
        if found >= 0:
            file.seek(file.tell() - len(piece) + found + 1)
            return bytes(out + piece[:found + 1])
        out += piece
    return bytes(out)


def cut(text: str, inside: bool) -> tuple[list[str], bool]:
    """The records that begin in ``text`` and aren't blank, and whether it ends inside quotes.

    With ``inside``, the text begins within a quoted field, whose record began earlier.
    """
    at, out, open_end = 0, [], False
    if inside:
        found = CONTINUED.match(text)
        at, open_end = found.end(), any(g is not None for g in found.groups())
    while at < len(text):
        found = RECORD.match(text, at)
        at, open_end = found.end(), any(g is not None for g in found.groups())
        record = (found[0] if open_end else found[0].removesuffix("\n")).removesuffix("\r")
        if record:
            out.append(record)
    return out, open_end


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, file = _lines(row["path"], row["start"], row["end"])
            file.close()
            cases = [cut(text, inside) for inside in (False, True)]
            rows.append({"path": row["path"], "start": row["start"], "end": row["end"],
                         "ends": [end for _, end in cases], "records": [len(found) for found, _ in cases],
                         "heads": [found[0] if found else None for found, _ in cases]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("ends", pa.list_(pa.bool_())),
            ("records", pa.list_(pa.int64())), ("heads", pa.list_(pa.string()))]))


def _cut_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text, file = _lines(row["path"], row["start"], row["end"])
            records, open_end = cut(text, row["inside"])
            with file:
                if open_end and records:  # the last record goes on behind the range
                    last = [records[-1]]
                    while line := _line(file).decode("latin-1"):
                        last.append(line)
                        if not cut(line, True)[1]:
                            break
                    records[-1:] = cut("".join(last), False)[0]
            numbers = range(row["first"], row["first"] + len(records))
            for k in range(0, max(1, len(records)), 10_000):
                part = records[k:k + 10_000]
                yield pa.RecordBatch.from_arrays([pa.array([row["path"]] * len(part), pa.string()), pa.array([row["start"]] * len(part), pa.int64()),
                                                  pa.array(numbers[k:k + 10_000], pa.int64()), pa.array(part, pa.string())],
                                                 names=["path", "start", "record_no", "raw"])


def survey(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``path, header, ranges``: each file's first record, and where and how its ranges begin."""
    ranges = files.where("length > 0").select("path", "length", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    seen = ranges.repartition(max(1, ranges.count())).mapInArrow(
        _survey, "path string, start long, end long, ends array<boolean>, records array<long>, heads array<string>")
    # The ranges of a file in order, a few values each, with what the ones before make of them.
    state = "struct<inside:boolean,first:bigint,header:string,out:array<struct<start:bigint,end:bigint,inside:boolean,first:bigint>>>"
    in_order = F.array_sort(F.collect_list(F.struct("start", "end", "ends", "records", "heads"))).alias("ranges")
    return seen.groupBy("path").agg(in_order).select("path", F.expr(f"""
        aggregate(ranges, cast(struct(false, 0L, null, array()) as {state}), (s, r) -> cast(struct(
            r.ends[int(s.inside)], s.first + r.records[int(s.inside)], coalesce(s.header, r.heads[int(s.inside)]),
            concat(s.out, array(struct(r.start, r.end, s.inside, s.first)))) as {state}))""").alias("all")).select(
        "path", "all.header", F.col("all.out").alias("ranges"))


def read_ranges(surveyed: DataFrame) -> DataFrame:
    """``path, start, record_no, raw``: the records of surveyed files by range; the header has number 0."""
    known = surveyed.select("path", F.inline("ranges"))
    # With a given number of partitions, adaptive execution doesn't put these few small rows into one.
    return known.repartition(max(1, known.count())).mapInArrow(_cut_ranges, "path string, start long, record_no long, raw string")
