"""Both long serving tables kept current as encrypted deliveries arrive.

A run takes only deliveries whose content no earlier run has seen, stages them
and keeps their signed monthly sums. Signed sums of several runs add up, so the
absolute totals of a group come out the same however its rows were delivered.

What the runs know lies in a state folder on shared storage:

- ``sums/run=<id>``: the signed sums of a run, for each group of both facts;
- ``register``: a row for each delivery ever taken, by the hash of its content. A
  run's rows are one file, written after its sums, and a run counts from then on:
  one that stopped earlier is done again from the start;
- ``served``: the runs that the serving tables hold. Totals of a year are always
  worked out from all runs, so serving a run twice changes nothing;
- ``staged/<id>`` and ``quarantine/<id>``: the staged rows, and failed deliveries,
  rejected members and rows without a year, with their reason.

One run works on a state folder at a time.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.layout import DEFAULT_LAYOUT as L
from ledgerspark.operators.facts import account_rows
from ledgerspark.operators.report import absolute, by_period, signed_totals
from ledgerspark.operators.serving import ServingStore
from ledgerspark.plans.full_run import COST_TABLE, SALES_TABLE, stage_archives
from ledgerspark.sources.tables import write_parquet

log = logging.getLogger(__name__)

REGISTER = "run string, content_hash string, path string, modification_time timestamp"
MONEY = "decimal(38,4)"
SUMS = ", ".join(["tabla string", "Ano int", *(f"{k} string" for k in L.cost_keys[1:]),
                  *(f"{m} {MONEY}" for m in L.month_names), "run string"])


def _read(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The table at ``folder``; empty before anything was written."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    there = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)
    return spark.read.schema(schema).parquet(folder) if there else spark.createDataFrame([], schema)


def unseen(archives: DataFrame, state: str) -> DataFrame:
    """Deliveries that no run has taken, with ``content_hash``; equal contents count once, whatever their paths."""
    known = _read(archives.sparkSession, f"{state}/register", REGISTER).select("content_hash")
    return (archives.withColumn("content_hash", F.sha2("content", 256))
            .join(known, "content_hash", "left_anti").dropDuplicates(["content_hash"]))


def fact_sums(ledger: DataFrame) -> DataFrame:
    """Signed monthly sums of the groups of both facts; sales have no levels below the first."""
    parts = []
    for table, label, keys in ((COST_TABLE, L.cost_label, L.cost_keys), (SALES_TABLE, L.sales_label, L.sales_keys)):
        sums = signed_totals(account_rows(ledger, label), keys, L.month_names)
        parts.append(sums.select(F.lit(table).alias("tabla"),
                                 *(F.col(k) if k in keys else F.lit(None).cast("string").alias(k) for k in L.cost_keys),
                                 *(F.col(m).cast(MONEY).alias(m) for m in L.month_names)))
    return parts[0].unionByName(parts[1])


def take(archives: DataFrame, keys: DataFrame, state: str) -> int:
    """Stage the deliveries not seen before and register them with their sums; returns how many there are."""
    spark, run = archives.sparkSession, uuid.uuid4().hex
    new = unseen(archives, state)
    listed = f"{state}/deliveries/{run}"
    write_parquet(new.select(F.lit(run).alias("run"), "content_hash", "path", "modification_time"), listed)
    taken = spark.read.schema(REGISTER).parquet(listed)
    count = taken.count()
    if count:
        staged = stage_archives(new, keys, output=f"{state}/staged/{run}", quarantine=f"{state}/quarantine/{run}")
        write_parquet(staged.where(F.col(L.year).isNull()), f"{state}/quarantine/{run}/without-year")
        write_parquet(fact_sums(staged.where(F.col(L.year).isNotNull())), f"{state}/sums/run={run}")
        write_parquet(taken.coalesce(1), f"{state}/register", mode="append")
    log.info("run %s took %d new deliveries", run, count)
    return count


def serve(spark: SparkSession, store: ServingStore, state: str, tables: dict[str, str]) -> dict[str, int]:
    """Bring the serving tables up to all registered runs; returns the rows written to each.

    Only years that a run not yet served has touched are worked out and replaced.
    """
    registered = _read(spark, f"{state}/register", REGISTER).select("run").distinct()
    waiting = registered.join(_read(spark, f"{state}/served", "run string"), "run", "left_anti")
    runs = [r[0] for r in waiting.collect()]  # those since the last run that ended well
    written = {}
    if runs:
        sums = _read(spark, f"{state}/sums", SUMS).join(registered, "run", "left_semi")
        for fact, table in tables.items():
            own = sums.where(F.col("tabla") == fact)
            # Fiscal years, so a few dozen values at most.
            years = [r[0] for r in own.where(F.col("run").isin(runs)).select(L.year).distinct().collect()]
            totals = (own.where(F.col(L.year).isin(years)).groupBy(*L.cost_keys)
                      .agg(*(F.sum(m).alias(m) for m in L.month_names)))
            kind = L.schema[L.month_columns[0]].dataType
            fact_rows = by_period(totals.select(*L.cost_keys, *(absolute(m, kind) for m in L.month_names)))
            written[table] = store.replace_years(fact_rows, table, years)[1]
        write_parquet(spark.createDataFrame([(r,) for r in runs], "run string").coalesce(1), f"{state}/served", mode="append")
    return written


def update(archives: DataFrame, keys: DataFrame, store: ServingStore, state: str,
           cost_table: str = COST_TABLE, sales_table: str = SALES_TABLE) -> dict[str, int]:
    """One incremental run over ``archives``, which may hold deliveries of earlier runs.

    Returns the rows written to each serving table; nothing is written, and
    nothing changes, if no delivery is new and all earlier runs are served.
    """
    state = os.fspath(state)
    store.create_long(cost_table)
    store.create_long(sales_table)
    take(archives, keys, state)
    return serve(archives.sparkSession, store, state, {COST_TABLE: cost_table, SALES_TABLE: sales_table})


def served_facts(store: ServingStore, cost_table: str = COST_TABLE, sales_table: str = SALES_TABLE) -> DataFrame:
    """The rows of both serving tables without their ids, tagged with the table's name."""
    return (store.read(cost_table).select(F.lit(COST_TABLE).alias("tabla"), "*")
            .unionByName(store.read(sales_table).select(F.lit(SALES_TABLE).alias("tabla"), "*")).drop("id"))
