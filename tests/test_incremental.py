"""Incremental runs give the facts over all deliveries, however these are split."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.facts import cost_fact, sales_fact
from ledgerspark.operators.serving import ServingStore, conform_long
from ledgerspark.plans import incremental
from ledgerspark.plans.full_run import COST_TABLE, SALES_TABLE, stage_archives
from ledgerspark.sources.tables import read_table


def expected(archives, keys):
    staged = stage_archives(archives.dropDuplicates(["content"]), keys).persist()
    rows = {(t, *r) for t, fact in ((COST_TABLE, cost_fact), (SALES_TABLE, sales_fact)) for r in conform_long(fact(staged)).collect()}
    staged.unpersist()
    return rows


@pytest.fixture(scope="module")
def deliveries(spark, sf0001):
    return read_table(spark, sf0001, "ledger_archives").repartition(4), read_table(spark, sf0001, "archive_keys")


@pytest.fixture(scope="module")
def whole(deliveries):
    return expected(*deliveries)


def served(store):
    rows = incremental.served_facts(store).collect()
    assert len(set(rows)) == len(rows)
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("runs", [1, 3])
def test_splits_and_resent_deliveries(spark, scratch, deliveries, whole, runs):
    archives, keys = deliveries
    store, state = ServingStore.fresh(spark), os.path.join(scratch, f"state-{uuid.uuid4().hex}")
    for run in range(runs):
        part = archives.where(F.pmod(F.xxhash64("path"), F.lit(runs)) == run)
        incremental.update(part.unionByName(part.withColumn("path", F.concat("path", F.lit(".again")))), keys, store, state)
    assert served(store) == whole
    location = spark.sql(f"DESCRIBE EXTENDED {store.name(COST_TABLE)}").where("col_name = 'Location'").first()[1]
    assert incremental.update(archives, keys, store, state) == {}
    assert spark.sql(f"DESCRIBE EXTENDED {store.name(COST_TABLE)}").where("col_name = 'Location'").first()[1] == location


@pytest.mark.parametrize("step", ["fact_sums", "serve", "by_period"])
def test_a_stopped_run_is_made_up_for(spark, scratch, monkeypatch, deliveries, whole, step):
    archives, keys = deliveries
    store, state = ServingStore.fresh(spark), os.path.join(scratch, f"state-{uuid.uuid4().hex}")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, step, stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.update(archives, keys, store, state)
    incremental.update(archives.limit(0), keys, store, state)  # serves what was registered
    assert served(store) == (set() if step == "fact_sums" else whole)
    incremental.update(archives, keys, store, state)
    assert served(store) == whole
