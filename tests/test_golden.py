"""The eight-row ledger: report, facts, calendar and ratios worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.layout import COST_LABEL, SALES_LABEL
from ledgerspark.operators import measures
from ledgerspark.operators.cleaning import infer_types
from ledgerspark.operators.facts import cost_fact, sales_fact
from ledgerspark.operators.report import by_period, not_budget, period_totals
from tests.ledger_rows import golden_ledger


def test_wide_report(spark):
    keys = ["Nivel1", "Pais_Territorio_Negocio", "Nivel9"]
    wide = period_totals(golden_ledger(spark).where(not_budget()), keys).orderBy(*keys)
    got = [tuple(r) for r in wide.select(*keys, "ENERO", "FEBRERO", "MARZO", "TRIMESTRE_1", "TOTAL_ANUAL")
           .collect()]
    assert got == [
        (COST_LABEL, "COLOMBIA", "MATERIAL", 50.0, 80.0, 10.0, 140.0, 140.0),
        (COST_LABEL, "COLOMBIA", "REBATE", 10.0, 0.0, 0.0, 10.0, 0.0),
        (COST_LABEL, "PANAMA", "MATERIAL", 30.0, 0.0, 0.0, 30.0, 30.0),
        (SALES_LABEL, "COLOMBIA", None, 80.0, 200.0, 0.0, 280.0, 300.0),
        (SALES_LABEL, "PERU", None, 40.0, 0.0, 0.0, 40.0, 40.0),
    ]


def test_facts_and_ratios(spark):
    ledger = golden_ledger(spark)
    costs, sales = cost_fact(ledger), sales_fact(ledger)
    assert costs.count() == 36 and costs.agg(F.sum("TOTAL_MES")).first()[0] == 180.0
    assert sales.count() == 24 and sales.agg(F.sum("TOTAL_MES")).first()[0] == 320.0
    grand = measures.grand_cost_to_sales(costs, sales).first()
    assert (grand.cost_total, grand.sales_total, grand.cost_to_sales) == (180.0, 320.0, 0.5625)
    cal = measures.calendar(costs)
    assert cal.count() == 24 and cal.filter(F.col("Pais_Territorio_Negocio") == "PERU").count() == 0
    ratios = measures.cost_to_sales(costs, sales, ["Pais_Territorio_Negocio", "Periodo"])
    assert ratios.count() == 24
    nonzero = sorted(tuple(r) for r in ratios.filter(F.col("cost_total") != 0).collect())
    assert nonzero == [
        ("COLOMBIA", dt.date(2019, 1, 1), 60.0, 80.0, 0.75),
        ("COLOMBIA", dt.date(2019, 2, 1), 80.0, 200.0, 0.4),
        ("COLOMBIA", dt.date(2019, 3, 1), 10.0, 0.0, 0.0),
        ("PANAMA", dt.date(2019, 1, 1), 30.0, None, 0.0),
    ]
    unreachable = measures.sales_without_cost(costs, sales)
    assert {r.Pais_Territorio_Negocio for r in unreachable.collect()} == {"PERU"}


def test_grand_totals_of_empty_input(spark):
    empty = golden_ledger(spark).limit(0)
    row = period_totals(empty).collect()
    assert len(row) == 1 and all(v == 0.0 for v in row[0])


@pytest.mark.parametrize("periods", [None, ["ENERO"], ["TRIMESTRE_2", "TOTAL_ANUAL"]])
def test_chosen_periods(spark, periods):
    keys = ["Nivel1", "Pais_Territorio_Negocio"]
    wide = period_totals(golden_ledger(spark).where(not_budget()), keys, periods)
    assert wide.columns[2:] == periods if periods else len(wide.columns) == 2 + 17
    assert wide.count() == 4
    long = by_period(wide)
    assert long.columns == keys + ["MES", "TOTAL_MES"] and long.count() == 4 * (len(wide.columns) - 2)


@pytest.mark.parametrize("values, expected", [
    (["12", "-3", "0", None], (3, 0, "bigint")),
    (["12", "0007", "00"], (3, 2, "string")),
    (["1.5", "2", "-0.25"], (3, 0, "double")),
    (["9223372036854775807", "-9223372036854775808"], (2, 0, "bigint")),
    (["9223372036854775808", "1"], (2, 0, "double")),
    (["NaN", "1"], (2, 0, "string")), (["1e5"], (1, 0, "string")), (["-0"], (1, 0, "bigint")),
    ([" 1"], (1, 0, "string")), (["1\n"], (1, 0, "string")), ([None, None], (0, 0, "string"))])
def test_infer_types(spark, values, expected):
    df = spark.createDataFrame([("c", v) for v in values], "column_name string, value string")
    assert infer_types(df.repartition(3)).first()[1:] == expected
