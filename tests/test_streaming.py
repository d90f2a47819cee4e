"""Streams over landed deliveries: files and rows, restarts, re-issues that empty a year."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from ledgerspark.operators.serving import ServingStore
from ledgerspark.streaming import deliveries as S

HEAD = "Ano|Cia|Nombre Cia|Negocio|Linea|Objeto|Pais Territorio Negocio|Nivel1|Vr_Ene_SUM\r\n"
# Made-up ledger records; the re-issue turns the only cost row of 2023 into a budget row.
FIRST = HEAD + "2023|01|ACME|0001|001|A|CO|1123-COSTO TOTAL|5\r\n"
OTHER = HEAD + "2022|01|ACME|0001|001|A|CO|1123-COSTO TOTAL|7\r\n"
REISSUE = HEAD + "2023|01|PRESUPUESTOS|0001|001|A|CO|1123-COSTO TOTAL|5\r\n"


def land(spark, folder, path, text, day):
    rows = [(path, dt.datetime(2024, 1, day), len(text), bytearray(text.encode("latin-1")))]
    (spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
     .coalesce(1).write.mode("append").parquet(folder))


def test_reissue_that_empties_a_year_removes_it(spark, scratch):
    root = os.path.join(scratch, f"cost-stream-{uuid.uuid4().hex}")
    landing, store = os.path.join(root, "landing"), ServingStore.fresh(spark)

    def run():
        S.cost_fact_stream(S.landed_rows(spark, landing), os.path.join(root, "out"), os.path.join(root, "checkpoint"),
                           store).awaitTermination()
        return {r.Ano for r in S.served_cost_fact(store).collect()}

    land(spark, landing, "/in/2023.csv", FIRST, 1)
    land(spark, landing, "/in/2022.csv", OTHER, 2)
    assert run() == {2022, 2023}
    land(spark, landing, "/in/2023_r1.csv", REISSUE, 3)
    assert run() == {2022}


def test_late_file_and_interrupted_batch(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"stage-stream-{uuid.uuid4().hex}")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    os.makedirs(landing)

    def drop_in(name, text, when):
        with open(os.path.join(landing, name), "wb") as fh:
            fh.write(text.encode("latin-1"))
        os.utime(os.path.join(landing, name), (when.timestamp(), when.timestamp()))

    def run():
        S.stage_export_stream(S.landed_files(spark, landing), out, os.path.join(root, "checkpoint")).awaitTermination()

    drop_in("new.csv", FIRST, dt.datetime(2024, 6, 1))
    write = S.write_parquet

    def fail_after_staging(df, path, **options):
        if "rejected" in path:
            raise OSError("made-up failure")
        write(df, path, **options)

    monkeypatch.setattr(S, "write_parquet", fail_after_staging)
    with pytest.raises(Exception, match="made-up failure"):
        run()
    monkeypatch.setattr(S, "write_parquet", write)
    run()
    assert S.staged_ledger(spark, out).count() == 1
    # A file whose modification time is months older than the newest one still counts.
    drop_in("late.csv", OTHER, dt.datetime(2024, 1, 1))
    run()
    assert {r.Ano for r in S.staged_ledger(spark, out).collect()} == {2022, 2023}
