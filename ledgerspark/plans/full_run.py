"""The whole run: encrypted deliveries to both long serving tables.

decrypt and unzip -> stage each CSV member (zstd Parquet) -> cost and sales
facts -> ``costos_totales_largo`` and ``ventas_largo``, each overwritten so a
rerun gives the same tables. Failed deliveries and rejected members are
written to a quarantine beside the staged ledger.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.operators.facts import cost_fact, sales_fact
from ledgerspark.operators.serving import ServingStore
from ledgerspark.plans.exports import stage_exports
from ledgerspark.session import checkpoint_dir
from ledgerspark.sources import archives as A
from ledgerspark.sources.tables import read_table, write_parquet

log = logging.getLogger(__name__)

COST_TABLE = "costos_totales_largo"
SALES_TABLE = "ventas_largo"


def stage_archives(archives: DataFrame, keys: DataFrame, output: str | None = None,
                   quarantine: str | None = None, force: bool = True) -> DataFrame:
    """Encrypted deliveries straight to the staged ledger.

    Each member is one export file, staged exactly as a delivered export;
    failed deliveries contribute nothing. With ``output``, each delivery is
    decrypted and unzipped once for the staged ledger and the quarantine.
    """
    extracted = A.extract(archives, keys)
    if not output:
        return stage_exports(_member_files(extracted))
    extracted.persist(StorageLevel.MEMORY_ONLY)  # decrypted files are not spilled to disk
    try:
        if quarantine:
            write_parquet(A.quarantined(extracted), os.path.join(quarantine, "deliveries"))
        return stage_exports(_member_files(extracted), output=output, force=force,
                             rejects=os.path.join(quarantine, "members") if quarantine else None)
    finally:
        extracted.unpersist()


def _member_files(extracted: DataFrame) -> DataFrame:
    """Archive members in the shape of delivered export files."""
    return A.extracted_members(extracted).select(F.concat_ws("!", "path", "member").alias("path"), "content")


def run_full(spark: SparkSession, archives: DataFrame, keys: DataFrame, store: ServingStore,
             staging_dir: str | None = None) -> dict[str, int]:
    """Run every step; returns the row count written to each serving table."""
    staging_dir = staging_dir or os.path.join(checkpoint_dir(spark), f"staged-{uuid.uuid4().hex[:12]}")
    staged = stage_archives(archives, keys, output=os.path.join(staging_dir, "ledger"),
                            quarantine=os.path.join(staging_dir, "quarantine"), force=True)
    # The staged ledger is already clean; the facts read it as it is.
    ledger = staged
    counts = {
        COST_TABLE: store.load_long(cost_fact(ledger), COST_TABLE, mode="overwrite"),
        SALES_TABLE: store.load_long(sales_fact(ledger), SALES_TABLE, mode="overwrite"),
    }
    for table, n in counts.items():
        log.info("%s: %d rows", table, n)
    return counts


def pyg_full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both long serving tables after a full run, each row tagged with its table."""
    store = ServingStore.fresh(spark)
    run_full(spark, read_table(spark, tables_dir, "ledger_archives"),
             read_table(spark, tables_dir, "archive_keys"), store)
    return (store.read(COST_TABLE).select(F.lit(COST_TABLE).alias("tabla"), "*")
            .unionByName(store.read(SALES_TABLE).select(F.lit(SALES_TABLE).alias("tabla"), "*")))
