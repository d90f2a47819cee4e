"""Plan shape: pruned scans with pushed filters, one exchange per unsorted
report, and Python only where archives are unzipped."""

from __future__ import annotations

import os

from ledgerspark.plans import exports, reports
from ledgerspark.plans.archives import archive_extract
from ledgerspark.operators import report
from ledgerspark.operators.facts import cost_fact


def plan(df) -> str:
    spark = df.sparkSession
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, previous)


def test_year_filter_reaches_the_scan(spark, sf001):
    p = plan(reports.filtered_report_compare(spark, sf001))
    assert "PushedFilters: [IsNotNull(Ano), GreaterThanOrEqual(Ano,2022)]" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(reports.cost_fact(spark, sf001))
    schema = p[p.index("ReadSchema: struct<"):].split(">")[0]
    assert "VARIACIONES" not in schema and "Porc_Distribucion" not in schema and "Vr_T1_SUM" not in schema


def test_unsorted_fact_has_one_exchange(spark, sf001):
    p = plan(reports.cost_fact(spark, sf001))
    assert p.count("Exchange") == 1 and "HashAggregate" in p and "Expand" in p


def test_statement_deals_a_larger_ledger_to_more_tasks(spark, sf001, monkeypatch):
    rows = reports.cleaned_ledger(spark, sf001).where(report.not_budget()).count()
    monkeypatch.setattr(report, "ROWS_TOGETHER", rows // 7 + 1)
    p = plan(reports.account_statement(spark, sf001))
    assert "RoundRobinPartitioning(7)" in p and p.index("RoundRobinPartitioning(7)") > p.index("Generate explode")


def test_staged_ledger_filters_push_down(spark, scratch, sf0001):
    out = os.path.join(scratch, "staged-pushdown")
    staged = exports.stage_exports(exports.read_exports(spark, sf0001), output=out, force=True)
    p = plan(cost_fact(staged))
    assert "EqualTo(Nivel1,1123-COSTO TOTAL)" in p and "Not(EqualTo(Nombre_Cia,PRESUPUESTOS))" in p


def test_python_runs_only_in_unzip(spark, sf001):
    for job in (reports.cost_to_sales_by_territory_month, reports.fold_change_audit, exports.ledger_stage,
                exports.export_restatement_upsert):
        p = plan(job(spark, sf001))
        assert "Python" not in p and "ArrowEval" not in p and "MapInArrow" not in p, job.__name__
    assert "MapInArrow" in plan(archive_extract(spark, sf001))
