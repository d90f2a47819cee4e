"""Encrypted deliveries: Fernet authentication and decryption, unzip, failures."""

from __future__ import annotations

import base64
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerspark.functions.fernet import output_name
from ledgerspark.sources import archives as A

# Test key and token from the public Fernet specification's test vectors, not a credential.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = ("gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64j"
              "VmpU4IwqDA==")
# Keys invented for these tests.
KEY_A = base64.urlsafe_b64encode(bytes(range(32))).decode()
KEY_B = base64.urlsafe_b64encode(bytes(range(100, 132))).decode()
KEY_OTHER = base64.urlsafe_b64encode(bytes(range(200, 232))).decode()

KEYS_SCHEMA = "key_id bigint, fernet_key string, valid_from timestamp, valid_to timestamp"
FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def keys(spark, *pairs):
    t0 = dt.datetime(2019, 1, 1)
    rows = [(i, k, t0, None if last else dt.datetime(2023, 1, 1)) for i, k, last in pairs]
    return spark.createDataFrame(rows, KEYS_SCHEMA)


def files(spark, named):
    now = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in named.items()], FILES_SCHEMA)


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, body in members.items():
            zf.writestr(name, body)
    return buf.getvalue()


def encrypt(spark, named, key):
    ring = keys(spark, (9, key, True))
    rows = A.encrypt_payloads(files(spark, named), ring).collect()
    return {r.path[: -len(".enc")]: bytes(r.content) for r in rows}


def test_spec_vector_verifies_and_decrypts(spark):
    ring = keys(spark, (1, SPEC_KEY, True))
    out = A.decrypt_payloads(files(spark, {"/d/hello.enc": SPEC_TOKEN.encode()}), ring).collect()
    assert [(r.path, r.out_path, bytes(r.content)) for r in out] == [("/d/hello.enc", "/d/hello", b"hello")]


def test_round_trip_and_token_format(spark):
    payload = {"/x/a.csv": b"Ano|x\r\n2020|\xf1\r\n", "/x/empty.csv": b"", "/x/big.bin": bytes(range(256)) * 500}
    tokens = encrypt(spark, payload, KEY_A)
    for token in tokens.values():
        assert b"\n" not in token and token.startswith(b"gAAAAA")
        raw = base64.urlsafe_b64decode(token)
        assert raw[0] == 0x80 and (len(raw) - 57) % 16 == 0
    ring = keys(spark, (1, KEY_B, False), (2, KEY_A, True))
    enc = files(spark, {p + ".enc": t for p, t in tokens.items()})
    back = {r.out_path: bytes(r.content) for r in A.decrypt_payloads(enc, ring).collect()}
    assert back == payload


def test_integrity_statuses(spark):
    good = zip_bytes({"pyg_2019.csv": b"Ano\r\n2019\r\n", "../../escape/pyg_2020.csv": b"Ano\r\n2020\r\n"})
    corrupt = zip_bytes({"m.csv": b"x" * 1000})[:-30]
    tokens = encrypt(spark, {"/e/good.zip": good, "/e/corrupt.zip": corrupt}, KEY_A)
    other = encrypt(spark, {"/e/other.zip": good}, KEY_OTHER)
    tampered = bytearray(tokens["/e/good.zip"])
    tampered[40] = ord("A") if tampered[40] != ord("A") else ord("B")
    deliveries = files(spark, {
        "/e/good.zip.enc": tokens["/e/good.zip"],
        "/e/again.zip.enc": tokens["/e/good.zip"],
        "/e/corrupt.zip.enc": tokens["/e/corrupt.zip"],
        "/e/other.zip.enc": other["/e/other.zip"],
        "/e/tampered.zip.enc": bytes(tampered),
        "/e/garbage.zip.enc": b"not a token at all",
    })
    ring = keys(spark, (1, KEY_B, False), (2, KEY_A, True))
    report = {r.path: (r.status, r.key_id, r.members, r.plain_bytes)
              for r in A.integrity(deliveries, ring).collect()}
    assert report == {
        "/e/good.zip.enc": ("ok", 2, 2, len(good)),
        "/e/again.zip.enc": ("ok", 2, 2, len(good)),
        "/e/corrupt.zip.enc": ("corrupt_zip", 2, None, len(corrupt)),
        "/e/other.zip.enc": ("invalid_token", None, None, None),
        "/e/tampered.zip.enc": ("invalid_token", None, None, None),
        "/e/garbage.zip.enc": ("invalid_token", None, None, None),
    }
    extracted = A.extract(deliveries, ring)
    members = sorted((r.path, r.member, bytes(r.content)) for r in A.extracted_members(extracted).collect())
    assert members == sorted([
        ("/e/good.zip.enc", "pyg_2019.csv", b"Ano\r\n2019\r\n"),
        ("/e/good.zip.enc", "../../escape/pyg_2020.csv", b"Ano\r\n2020\r\n"),
        ("/e/again.zip.enc", "pyg_2019.csv", b"Ano\r\n2019\r\n"),
        ("/e/again.zip.enc", "../../escape/pyg_2020.csv", b"Ano\r\n2020\r\n"),
    ])
    quarantine = {r.path: r.reason for r in A.quarantined(extracted).collect()}
    assert quarantine == {"/e/corrupt.zip.enc": "corrupt_zip", "/e/other.zip.enc": "invalid_token",
                          "/e/tampered.zip.enc": "invalid_token", "/e/garbage.zip.enc": "invalid_token"}
    decrypted = {r.path for r in A.decrypt_payloads(deliveries, ring).collect()}
    assert decrypted == {"/e/good.zip.enc", "/e/again.zip.enc", "/e/corrupt.zip.enc"}
    assert {r.path for r in A.invalid_tokens(deliveries, ring).collect()} == {
        "/e/other.zip.enc", "/e/tampered.zip.enc", "/e/garbage.zip.enc"}


def test_key_material_stays_out_of_plans(spark):
    ring = keys(spark, (1, KEY_A, True))
    plan = A.decrypt_payloads(files(spark, {"/d/x.enc": SPEC_TOKEN.encode()}), ring)._jdf \
        .queryExecution().toString()
    assert KEY_A not in plan and base64.urlsafe_b64decode(KEY_A).hex() not in plan.lower()


def test_any_damage_to_a_token_is_an_invalid_token(spark):
    """The token with one byte altered, or cut short, never stops the job."""
    token = SPEC_TOKEN.encode()
    damaged = {f"/d/{k}-{c}.enc": token[:k] + c.encode() + token[k + 1:] for k in (0, 5, 50, len(token) - 3) for c in "!=\n"}
    damaged |= {f"/d/cut-{n}.enc": token[:-n] for n in range(1, 9)}
    got = A.invalid_tokens(files(spark, damaged), keys(spark, (1, KEY_A, True)))
    assert {r["path"] for r in got.collect()} == set(damaged)


def test_encryption_needs_one_current_key(spark):
    for ring in (((1, KEY_A, False),), ((1, KEY_A, True), (2, KEY_B, True))):
        with pytest.raises(ValueError, match="one current key"):
            A.encrypt_payloads(files(spark, {"/d/x": b"x"}), keys(spark, *ring))


@pytest.mark.parametrize("path,expected", [
    ("/a/b/file.zip.enc", "/a/b/file.zip"),
    ("/a/b/file.zip", "/a/b/file_decrypted.zip"),
    ("/a/b.c/file.tar.gz", "/a/b.c/file.tar_decrypted.gz"),
    ("/a/b/file", "/a/b/file_decrypted"),
])
def test_output_name(spark, path, expected):
    got = spark.createDataFrame([(path,)], "p string").select(output_name(F.col("p"))).first()[0]
    assert got == expected


def test_archives_of_sample_tables(spark, sf001):
    from ledgerspark.plans.archives import archive_extract, archive_integrity_report
    report = archive_integrity_report(spark, sf001).collect()
    ok = {r.path: r.members for r in report if r.status == "ok"}
    members = archive_extract(spark, sf001).groupBy("path").count().collect()
    assert {r.path: r["count"] for r in members} == ok


def test_invalid_tokens_are_reported(spark, sf001, caplog):
    import logging
    from ledgerspark.plans.archives import decrypt_archives
    with caplog.at_level(logging.ERROR, logger="ledgerspark.plans.archives"):
        rows = decrypt_archives(spark, sf001).collect()
    integrity = {r.path: r.status for r in A.integrity(*[spark.read.parquet(f"{sf001}/{t}.parquet")
                                                         for t in ("ledger_archives", "archive_keys")]).collect()}
    assert {r.path for r in rows} == {p for p, s in integrity.items() if s != "invalid_token"}
    if "invalid_token" in integrity.values():
        assert "invalid token" in caplog.text


def test_extract_to_writes_members_and_quarantine(spark, scratch, sf001):
    import os
    archives = spark.read.parquet(f"{sf001}/ledger_archives.parquet")
    keys = spark.read.parquet(f"{sf001}/archive_keys.parquet")
    out = os.path.join(scratch, "extract-to")
    counts = A.extract_to(archives, keys, os.path.join(out, "members"), os.path.join(out, "quarantine"))
    statuses = [r.status for r in A.integrity(archives, keys).collect()]
    assert counts["quarantined"] == sum(s != "ok" for s in statuses)
    assert counts["members"] == A.extracted_members(A.extract(archives, keys)).count()
