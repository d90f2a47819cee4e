"""Jobs over the encrypted deliveries (``ledger_archives``) and the key ring (``archive_keys``)."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.plans.full_run import stage_archives
from ledgerspark.session import checkpoint_dir
from ledgerspark.sources import archives as A
from ledgerspark.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)


def _inputs(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "ledger_archives"), read_table(spark, tables_dir, "archive_keys")


def archive_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: status, the key that verifies it, member count and plaintext size."""
    return A.integrity(*_inputs(spark, tables_dir))


def report_invalid_tokens(archives: DataFrame, keys: DataFrame) -> int:
    """Write deliveries no listed key opens to a quarantine table and log where; returns how many there are."""
    folder = f"{checkpoint_dir(archives.sparkSession)}/invalid-tokens-{uuid.uuid4().hex}"
    A.invalid_tokens(archives, keys).write.parquet(folder)
    n = archives.sparkSession.read.parquet(folder).count()
    if n:
        log.error("%d deliveries have an invalid token (no listed key verifies them); they are listed in %s", n, folder)
    return n


def decrypt_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plaintext bytes and output file name of every delivery whose token is valid.

    Deliveries with an invalid token give no row and are reported as errors.
    """
    archives, keys = _inputs(spark, tables_dir)
    report_invalid_tokens(archives, keys)
    return A.decrypt_payloads(archives, keys)


def archive_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member of every delivery that authenticates and unzips.

    The others are written with their reason to a quarantine table; decrypted bytes are not written.
    """
    archives, keys = _inputs(spark, tables_dir)
    extracted = A.extract(archives, keys)
    write_parquet(A.quarantined(extracted), f"{_new_folder(spark, 'archive-extract')}/quarantine")
    return A.extracted_members(extracted)


def archive_ledger_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encrypted deliveries straight to the staged, cleaned ledger, with failed deliveries and members beside it."""
    folder = _new_folder(spark, "archive-ledger")
    return stage_archives(*_inputs(spark, tables_dir), output=f"{folder}/ledger", quarantine=f"{folder}/quarantine")


def _new_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run's output; the log says where it is."""
    folder = f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, folder)
    return folder


def encrypt_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export file as a Fernet token under the current key, path suffixed ``.enc``."""
    return A.encrypt_payloads(read_table(spark, tables_dir, "ledger_exports"),
                              read_table(spark, tables_dir, "archive_keys"))
