"""Web archives: writing gzip-compressed WARC files and reading them in byte ranges.

Every record is a gzip member of its own, so a file can be read from any
member on. A reading task takes a range of bytes, looks for the gzip magic
number, checks each candidate by decoding a WARC header from it, and owns the
records whose member starts inside its range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from ledgerspark.llm.common import stored

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _files(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path in it; Hadoop writes local paths as ``file:/x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC digest fields hold it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit of ``refers_to`` without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", uri)))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 5, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse(data: bytes) -> dict:
    """The fields of a decompressed record; a revisit's payload is null and its length the one it had."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    bare = lambda name: warc[name].strip("<>") if name in warc else None
    return {"record_type": warc["warc-type"], "record_id": bare("warc-record-id"),
            "target_uri": warc.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
            "payload_digest": warc.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
            "payload": None if revisit else payload}


def _inflate(file, held: bytes) -> tuple[bytes, bytes] | None:
    """The record whose gzip member ``held`` begins with, and the bytes read after it; None if there is no whole one."""
    member, out, piece = zlib.decompressobj(31), bytearray(), held
    try:
        while not member.eof:
            if not piece:
                return None  # the file ends within the member
            out += member.decompress(piece)
            if not b"WARC/".startswith(out[:5]):
                return None
            piece = b"" if member.eof else file.read(READ_BYTES)
    except zlib.error:
        return None
    return (bytes(out), member.unused_data) if len(out) > 5 else None


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decompressed WARC records whose gzip member starts at a byte in ``[start, end)`` of ``file``.

    A magic number inside compressed data doesn't decode to a WARC header and
    is passed over, as is a damaged or cut member.
    """
    file.seek(start)
    held, at = b"", start  # bytes read but not used, and where they begin
    while at < end:
        found = held.find(MAGIC)
        if found < 0:
            keep = min(len(held), len(MAGIC) - 1)
            at, held = at + len(held) - keep, held[len(held) - keep:]
            more = file.read(READ_BYTES)
            if not more:
                return
            held += more
            continue
        at, held = at + found, held[found:]
        if at >= end:
            return
        record = _inflate(file, held)
        if record:
            yield record[0]
            held = record[1]
            at = file.tell() - len(held)
        else:  # go on after this magic number, over the bytes read before it was tried
            at, held = at + 1, held[1:]
            file.seek(at + len(held))


def find_copies(pages: DataFrame, id_col: str, payload: str, least_bytes: int) -> DataFrame:
    """``id_col, digest, first``: payloads that equal the one of a smaller id, and that smallest id."""
    known = stored(pages.where(F.octet_length(payload) >= least_bytes).select(
        F.col(id_col), F.sha1(F.encode(payload, "UTF-8")).alias("digest")), "payload-digests")
    firsts = known.groupBy("digest").agg(F.min(id_col).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (known.join(firsts, "digest").where(~F.col(id_col).eqNullSafe(F.col("first")) & F.col("first").isNotNull())
            .select(id_col, "digest", "first").distinct())


def write(pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
          least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row into archives under ``folder``; returns ``path, bytes, records`` of each.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id becomes a response and the others revisits of it; rows
    that share that id are all responses. A null payload is empty, a null id
    can't be referred to, and a null address is left out. ``folder`` is shared
    storage. A task that runs again writes a new file, and only files of the
    returned table count.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    copies = find_copies(rows, "id", "payload", least_bytes).select(
        F.col("id").alias("_id"), F.col("digest").alias("_digest"), F.col("first"))
    marked = rows.join(copies, F.col("id").eqNullSafe(F.col("_id"))
                       & (F.sha1(F.encode("payload", "UTF-8")) == F.col("_digest")), "left")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _files(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        size = count = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    data = record(f"urn:page:{row['id']}", row["uri"], row["payload"].encode(),
                                  None if row["first"] is None else f"urn:page:{row['first']}", date)
                    out.write(data)
                    size, count = size + len(data), count + 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [count]})

    return stored(marked.select("id", "uri", "payload", "first")
                  .mapInArrow(save, "path string, bytes long, records long"), "archives")


def read(archives: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of archives listed as ``path, bytes``, read in ranges of ``split_bytes``, each by a task of its own."""
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    tasks = max(1, ranges.count())

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                            ("refers_to", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _files(row["path"])
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for data in members(file, row["start"], row["start"] + split_bytes):
                        rows.append(parse(data))
                        held += len(data)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # With a given number of partitions, adaptive execution doesn't put these few small rows into one.
    return ranges.repartition(tasks).mapInArrow(load, RECORD_SCHEMA)
