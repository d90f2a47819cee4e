"""Jobs without a SQL statement against plain-Python versions over the sample tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerspark.layout import LEDGER_SCHEMA, NATURAL_KEY
from ledgerspark.plans import exports as E
from ledgerspark.plans.archives import archive_ledger_stage
from ledgerspark.plans.full_run import pyg_full_run
from ledgerspark.operators.facts import cost_fact, sales_fact
from tests.brute import records, stage_file
from tests.sql_check import normalized

NAMES = LEDGER_SCHEMA.fieldNames()
KEY_AT = [NAMES.index(k) for k in NATURAL_KEY]


def test_restatement_matches_python(spark, sf001):
    files = E.read_exports(spark, sf001).select("path", "modification_time", "content").collect()
    newest = {}
    rows_by_file = {}
    for f in files:
        rejected, rows, _ = stage_file(bytes(f.content))
        if rejected:
            continue
        version = (f.modification_time, f.path)
        rows_by_file[version] = rows
        for r in rows:
            key = tuple(r[i] for i in KEY_AT)
            newest[key] = max(newest.get(key, version), version)
    expected = [r for version, rows in rows_by_file.items() for r in rows
                if newest[tuple(r[i] for i in KEY_AT)] == version]
    got = [tuple(r) for r in E.export_restatement_upsert(spark, sf001).collect()]
    assert normalized(got) == normalized(expected)


def test_header_check_matches_python(spark, sf001):
    expected = {}
    for f in E.read_exports(spark, sf001).select("path", "content").collect():
        header = records(bytes(f.content))[0]
        norm = [h.replace(" ", "_") for h in header]
        expected[f.path] = (len(header), [h for h in header if " " in h],
                            [c for c in NAMES if c not in norm], [h for h in norm if h not in NAMES])
    got = {r.path: (r.header_fields, r.spaced_names, r.missing, r.extra)
           for r in E.export_header_check(spark, sf001).collect()}
    assert got == expected


def test_full_run_tables_are_the_numbered_facts(spark, sf001):
    out = pyg_full_run(spark, sf001)
    staged = archive_ledger_stage(spark, sf001)
    for table, fact in (("costos_totales_largo", cost_fact(staged)), ("ventas_largo", sales_fact(staged))):
        t = out.filter(F.col("tabla") == table)
        n = fact.count()
        assert sorted(r.id for r in t.select("id").collect()) == list(range(1, n + 1))
        got = t.select(F.sum("total_mes")).first()[0] or 0.0
        want = fact.select(F.sum("TOTAL_MES")).first()[0] or 0.0
        assert math.isclose(got, want, rel_tol=1e-12)
    assert pyg_full_run(spark, sf001).count() == out.count()
