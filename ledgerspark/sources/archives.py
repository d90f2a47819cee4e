"""Encrypted ZIP deliveries: authenticate, decrypt, unzip.

Authentication and decryption run in the JVM on built-in expressions (see
``ledgerspark.functions.fernet``). Spark has no ZIP reader, so unzipping is
the one step in Python: a ``mapInArrow`` over the decrypted archives that
yields one row per member. An archive cannot be split, so each is read by a
single task; parallelism comes from the number of deliveries. Set
``spark.sql.execution.arrow.maxBytesPerBatch`` to bound how many archive
bytes one Arrow batch carries to Python.

Member names are data, not paths: they are returned as stored and never
used to build a file path.
"""

from __future__ import annotations

import io
import re
import shutil
import sys
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, functions as F

from ledgerspark.functions import fernet
from ledgerspark.sources.tables import keep_rows, write_parquet

# The ZIP reader runs in Python workers; shipping this module's functions by
# value means executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVALID_TOKEN = "invalid_token"
CORRUPT_ZIP = "corrupt_zip"
OK = "ok"
#: Bytes of a member held at once while it is unpacked into a file.
PIECE_BYTES = 1 << 20


def key_ring(keys: DataFrame) -> DataFrame:
    """One row holding every key's HMAC pads and encryption half.

    Every delivery is checked against every listed key, so the ring travels to
    each task. It has about 200 bytes for a key that was ever issued.
    """
    ipad, opad, enc = fernet.key_material(F.col("fernet_key"))
    ring = keys.select(F.struct(F.col("key_id").cast("bigint").alias("key_id"), ipad.alias("ipad"),
                                opad.alias("opad"), enc.alias("enc")).alias("k"))
    return ring.agg(F.collect_list("k").alias("ring"))


def open_tokens(archives: DataFrame, keys: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``status`` (ok or invalid_token so far), ``key_id`` and ``plaintext`` to each delivery.

    A token is valid when it is well formed and its HMAC verifies under some
    listed key; the first such key (lowest ``key_id``) decrypts it. Token
    age and key validity dates are not checked. Decryption happens only for
    valid tokens. Select rows of the result through ``keep_rows``, not ``filter``.
    """
    ring = key_ring(keys).select(F.array_sort("ring", lambda a, b: F.when(
        a["key_id"] < b["key_id"], -1).when(a["key_id"] > b["key_id"], 1).otherwise(0)).alias("ring"))
    raw = fernet.urlsafe_b64decode(F.col(content_col).cast("string"))
    t = archives.withColumn("_tok", raw)
    parts = fernet.token_parts(F.col("_tok"))
    t = t.withColumn("_ok", parts["well_formed"]).withColumn("_signed", parts["signed"]) \
         .withColumn("_mac", parts["mac"]).withColumn("_ring", ring.scalar())
    hits = F.filter("_ring", lambda k: fernet.hmac_sha256(k["ipad"], k["opad"], F.col("_signed")) == F.col("_mac"))
    t = t.withColumn("_hit", F.when(F.col("_ok"), F.try_element_at(hits, F.lit(1))))
    plain = F.try_aes_decrypt(fernet.token_parts(F.col("_tok"))["iv_ct"], F.col("_hit.enc"),
                              F.lit("CBC"), F.lit("PKCS"))
    t = t.withColumn("plaintext", F.when(F.col("_hit").isNotNull(), plain))
    t = t.withColumn("key_id", F.when(F.col("plaintext").isNotNull(), F.col("_hit.key_id")))
    t = t.withColumn("status", F.when(F.col("plaintext").isNull(), F.lit(INVALID_TOKEN)))
    return t.drop("_tok", "_ok", "_signed", "_mac", "_ring", "_hit")


def decrypt_payloads(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """``path, out_path, content`` for each delivery whose token is valid."""
    opened = open_tokens(archives, keys)
    return keep_rows(opened, F.col("status").isNull(),
                     ["path", fernet.output_name(F.col("path")).alias("out_path"),
                      F.col("plaintext").alias("content")])


def invalid_tokens(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """Deliveries whose token no listed key verifies: the decryption errors to report."""
    opened = open_tokens(archives, keys)
    return keep_rows(opened, F.col("status") == INVALID_TOKEN, ["path", "status"])


def encrypt_payloads(files: DataFrame, keys: DataFrame) -> DataFrame:
    """Encrypt each file with the current key (``valid_to`` null) as a Fernet token.

    Output ``path`` is the input path followed by ``.enc``.
    """
    current = keys.filter(F.col("valid_to").isNull())
    n = current.count()
    if n != 1:
        raise ValueError(f"encryption needs one current key, the key table has {n}")
    ring = key_ring(current)
    t = files.withColumn("_ring", ring.scalar()).withColumn("_k", F.try_element_at("_ring", F.lit(1)))
    token = fernet.encrypt_token(F.col("content"), F.col("_k.ipad"), F.col("_k.opad"), F.col("_k.enc"))
    return t.select(F.concat(F.col("path"), F.lit(".enc")).alias("path"), token.alias("content"))


# ---------------------------------------------------------------- unzip
EXTRACT_SCHEMA = ("path string, member string, content binary, member_no int, members int, "
                  "status string, key_id bigint, plain_bytes bigint, error string")
_EXTRACT_ARROW = pa.schema([
    ("path", pa.string()), ("member", pa.string()), ("content", pa.binary()), ("member_no", pa.int32()),
    ("members", pa.int32()), ("status", pa.string()), ("key_id", pa.int64()), ("plain_bytes", pa.int64()),
    ("error", pa.string())])
_UNPACKED = pa.schema([("path", pa.string()), ("member", pa.string()), ("file", pa.string()), ("length", pa.int64()),
                       ("status", pa.string()), ("error", pa.string())])
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, ValueError, NotImplementedError, OSError,
               RuntimeError)  # zipfile raises it for a member that needs a password


def _read_zip(data: bytes, keep_content: bool):
    """``[(member, bytes or None)]`` of a ZIP, every member decompressed and CRC-checked."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        out = []
        for info in zf.infolist():
            if info.is_dir():
                continue
            body = zf.read(info)
            out.append((info.filename, body if keep_content else None))
        return out


def _open_zips(keep_members: bool):
    def run(batches):
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in ("path", "status", "key_id", "plaintext")}
            for path, status, key_id, data in zip(cols["path"], cols["status"], cols["key_id"],
                                                  cols["plaintext"]):
                rows = []
                plain_bytes = None if data is None else len(data)
                if status is not None:
                    rows.append((path, None, None, None, None, status, None, None, None))
                else:
                    try:
                        members = _read_zip(data, keep_members)
                    except _ZIP_ERRORS as exc:
                        rows.append((path, None, None, None, None, CORRUPT_ZIP, key_id, plain_bytes,
                                     f"{type(exc).__name__}: {exc}"))
                    else:
                        if keep_members:
                            for no, (name, body) in enumerate(members, start=1):
                                rows.append((path, name, body, no, len(members), OK, key_id, plain_bytes, None))
                        if not keep_members or not members:
                            rows.append((path, None, None, None, len(members), OK, key_id, plain_bytes, None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], type=_EXTRACT_ARROW.field(i).type)
                     for i in range(len(_EXTRACT_ARROW))], schema=_EXTRACT_ARROW)
    return run


def extract(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """Authenticate, decrypt and unzip every delivery in one pass.

    One row per member of each passing delivery (``status`` ok), and one
    row with a null member for each delivery that fails (``status``
    invalid_token or corrupt_zip, with ``error``). Decrypted bytes stay in
    memory; nothing is written to disk.
    """
    opened = open_tokens(archives, keys).select("path", "status", "key_id", "plaintext")
    return opened.mapInArrow(_open_zips(keep_members=True), EXTRACT_SCHEMA)


def extracted_members(extracted: DataFrame) -> DataFrame:
    """The member rows of ``extract``: ``path, member, content``."""
    return (extracted.filter((F.col("status") == OK) & F.col("member").isNotNull())
            .select("path", "member", "content"))


def quarantined(extracted: DataFrame) -> DataFrame:
    """The failed deliveries of ``extract`` with their reason."""
    return (extracted.filter(F.col("status") != OK)
            .select("path", F.col("status").alias("reason"), "error"))


def integrity(archives: DataFrame, keys: DataFrame) -> DataFrame:
    """One row per delivery: status, verifying key, member count and plaintext length."""
    opened = open_tokens(archives, keys).select("path", "status", "key_id", "plaintext")
    summary = opened.mapInArrow(_open_zips(keep_members=False), EXTRACT_SCHEMA)
    return summary.select(
        "path", "status",
        F.when(F.col("status") != INVALID_TOKEN, F.col("key_id")).alias("key_id"),
        F.when(F.col("status") == OK, F.col("members")).alias("members"),
        F.when(F.col("status") != INVALID_TOKEN, F.col("plain_bytes")).alias("plain_bytes"))


def extract_to(archives: DataFrame, keys: DataFrame, members_out: str, quarantine_out: str) -> dict[str, int]:
    """Extract every delivery once; write the members and the failed deliveries (with reason).

    The extraction is kept (memory, spilling to disk) while both outputs are
    written, so each delivery is decrypted and unzipped once; a lost block is
    recomputed from lineage. Returns the number of member rows and of
    quarantined deliveries.
    """
    extracted = extract(archives, keys).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(extracted_members(extracted), members_out)
        write_parquet(quarantined(extracted), quarantine_out)
        spark = archives.sparkSession
        return {"members": spark.read.parquet(members_out).count(),
                "quarantined": spark.read.parquet(quarantine_out).count()}
    finally:
        extracted.unpersist()


# ---------------------------------------------------------------- members as files
def unpack_to(archives: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """Unpack deliveries into files under ``folder``, a piece at a time: ``path, member, file, length, status, error``.

    For archives whose members are too large for a row or for a worker's
    memory. Files get names of their own, since member names are data; a task
    that runs again writes new ones, and only the files of the returned table
    count. A delivery that fails has one row without a file. Select the ok rows
    with ``file`` as ``path`` to stage them in ranges.
    """
    opened = open_tokens(archives, keys).select("path", "status", "plaintext")

    def unpack(path: str, data: bytes):
        store, root = fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", folder))
        store.create_dir(root, recursive=True)
        with zipfile.ZipFile(io.BytesIO(data)) as archive:
            for info in archive.infolist():
                if not info.is_dir():
                    name = f"member-{uuid.uuid4().hex}.csv"
                    with archive.open(info) as member, store.open_output_stream(f"{root}/{name}", compression=None) as out:
                        shutil.copyfileobj(member, out, PIECE_BYTES)
                    yield {"path": path, "member": info.filename, "file": f"{folder}/{name}", "length": info.file_size, "status": OK}

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = [{"path": row["path"], "status": row["status"]}]
                if row["status"] is None:
                    try:
                        rows = list(unpack(row["path"], row["plaintext"]))
                    except _ZIP_ERRORS as exc:
                        rows = [{"path": row["path"], "status": CORRUPT_ZIP, "error": f"{type(exc).__name__}: {exc}"}]
                yield pa.RecordBatch.from_pylist(rows, _UNPACKED)

    listed = f"{folder}/listed-{uuid.uuid4().hex}"
    write_parquet(opened.mapInArrow(run, "path string, member string, file string, length long, status string, error string"), listed)
    return archives.sparkSession.read.parquet(listed)
