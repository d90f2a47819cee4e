"""Properties: the clean is idempotent, long output has groups x measures rows,
results do not depend on partitioning, percentiles keep their rank bound."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions.text import clean_text
from ledgerspark.layout import FOLD_FROM, LOST_LETTER, MONTH_COLUMNS, QUARTER_COLUMNS
from ledgerspark.operators.cleaning import clean_ledger
from ledgerspark.operators.measures import ratio_percentiles
from ledgerspark.operators.report import by_period, period_totals
from ledgerspark.plans.reports import cost_to_sales_by_territory_month, cost_ratio_percentiles, raw_ledger
from tests.sql_check import normalized

ALPHABET = FOLD_FROM + LOST_LETTER + "aZ àç|\" ́"
texts = st.one_of(st.none(), st.sampled_from(["NULL", "null", "", "Null", " NULL"]),
                  st.text(alphabet=ALPHABET, max_size=12))
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_clean_is_idempotent_and_complete(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    once = df.select(clean_text(F.col("s")).alias("s"))
    twice = once.select(clean_text(F.col("s")).alias("s"))
    a, b = [r.s for r in once.collect()], [r.s for r in twice.collect()]
    # Idempotent, except that a value made only of lost-letter marks cleans to
    # an empty string (kept, as the tokens are nulled before folding) which a
    # second clean then reads as a missing-value token.
    assert b == [None if x == "" else x for x in a]
    for v, c in zip(values, a):
        if v is None or v in ("NULL", "null", ""):
            assert c is None
        else:
            assert c is not None and not any(ch in c for ch in FOLD_FROM + LOST_LETTER)
            assert len(c) == len(v) - v.count(LOST_LETTER)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([2019, 2020]),
                          st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=40),
       st.integers(1, 9))
def test_long_rows_and_partitioning(spark, rows, partitions):
    from tests.ledger_rows import ledger_row
    from ledgerspark.layout import LEDGER_SCHEMA
    data = [ledger_row(u, "001", "X", "T", "L", None, [None if v is None else float(v)] * 12,
                       [None if v is None else float(v)], year=y) for u, y, v in rows]
    df = spark.createDataFrame(data, LEDGER_SCHEMA)
    keys = ["Ano", "Negocio"]
    groups = len({(y, u) for u, y, _ in rows})
    long_out = by_period(period_totals(df, keys))
    assert long_out.count() == groups * 17
    one = normalized(period_totals(df.coalesce(1), keys).collect())
    many = normalized(period_totals(df.repartition(partitions), keys).collect())
    assert one == many


def test_percentiles_within_rank_bound(spark, sf001):
    ratios = cost_to_sales_by_territory_month(spark, sf001).collect()
    by_territory = {}
    for r in ratios:
        by_territory.setdefault(r.Pais_Territorio_Negocio, []).append(r.cost_to_sales)
    got = {r.Pais_Territorio_Negocio: r for r in cost_ratio_percentiles(spark, sf001).collect()}
    assert set(got) == set(by_territory)
    for t, values in by_territory.items():
        values.sort()
        n = len(values)
        assert got[t].n_periods == n
        for q, est in ((0.5, got[t].p50), (0.9, got[t].p90)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_percentiles_of_one_hot_group(spark):
    rows = [("HOT", float(i % 97)) for i in range(3000)] + [("COLD", 1.0)]
    df = spark.createDataFrame(rows, "t string, cost_to_sales double").repartition(8)
    out = {r.t: r for r in ratio_percentiles(df, ["t"]).collect()}
    assert out["HOT"].n_periods == 3000 and out["COLD"].p50 == 1.0
    ordered = sorted(v for _, v in rows[:3000])
    assert abs(ordered.index(out["HOT"].p50) + 1 - 1500) <= 30 or out["HOT"].p50 in ordered[1470:1530]


def test_clean_keeps_rows_and_types(spark, odd):
    raw = raw_ledger(spark, odd)
    clean = clean_ledger(raw)
    assert clean.schema == raw.schema and clean.count() == raw.count()


def test_decimal_amounts_stay_decimal_and_totals_repeat_exactly(spark):
    df = spark.range(5000).selectExpr("id % 3 k", *(
        f"cast(sin(id * {n}) * 1e9 as double) {c}" for n, c in enumerate((*MONTH_COLUMNS, *QUARTER_COLUMNS), start=1)))
    runs = [sorted(map(tuple, period_totals(df.repartition(n), ["k"]).collect())) for n in (1, 7, 64)]
    assert runs[0] == runs[1] == runs[2]  # to the last bit
    exact = df.select("k", *(F.col(c).cast("decimal(18,2)").alias(c) for c in df.columns[1:]))
    totals = period_totals(exact, ["k"])
    assert totals.schema["ENERO"].dataType.simpleString() == totals.schema["TOTAL_ANUAL"].dataType.simpleString() == "decimal(28,2)"
    want = {k: abs(sum(r["Vr_Ene_SUM"] for r in exact.collect() if r["k"] == k)) for k in range(3)}
    assert {r["k"]: r["ENERO"] for r in totals.collect()} == want
