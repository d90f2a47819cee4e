"""Ledger reports, facts, ratios and audits over the typed ledger table.

Each job reads ``pyg_ledger`` (and for the serving audits ``served_cost_long``)
from ``tables_dir``. Beside each job is the SQL that states the same result
over the same tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.functions.periods import period_date, period_key
from ledgerspark.layout import (
    ANNUAL_NAME, BUDGET_COMPANY, COST_KEYS, COST_LABEL, DEFAULT_LAYOUT, LEDGER_SCHEMA,
    MONTH_COLUMNS, MONTH_NAMES, QUARTER_COLUMNS, QUARTER_NAMES, SALES_KEYS, SALES_LABEL,
)
from ledgerspark.operators import audits, measures, trends
from ledgerspark.operators.cleaning import clean_ledger
from ledgerspark.operators.facts import account_rows, cost_fact as build_cost_fact
from ledgerspark.operators.facts import sales_fact as build_sales_fact
from ledgerspark.operators.report import account_statement as build_account_statement, by_period, filter_month, not_budget, period_totals
from ledgerspark.sources.tables import read_table

L = DEFAULT_LAYOUT


def raw_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pyg_ledger")


def cleaned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ledger(raw_ledger(spark, tables_dir))


# ---------------------------------------------------------------- SQL pieces
def _q(name: str) -> str:
    return '"' + name + '"'


def _clean_sql_expr(col: str) -> str:
    return (f"translate(CASE WHEN {_q(col)} IN ('NULL', 'null', '') THEN NULL ELSE {_q(col)} END, "
            f"'áéíóúÁÉÍÓÚüÜñÑ�', 'aeiouAEIOUuUnN') AS {_q(col)}")


def _cleaned_select() -> str:
    parts = []
    for f in LEDGER_SCHEMA.fields:
        parts.append(_clean_sql_expr(f.name) if f.dataType.typeName() == "string" else _q(f.name))
    return "SELECT " + ", ".join(parts) + " FROM pyg_ledger"


# The cleaned ledger as a DuckDB subquery: tokens to null, then the accent fold.
CLEANED_LEDGER_SQL = _cleaned_select()

MONTH_MEASURES_SQL = ", ".join(
    f"abs(coalesce(sum({_q(c)}), 0)) AS {n}" for c, n in zip(MONTH_COLUMNS, MONTH_NAMES))
QUARTER_MEASURES_SQL = ", ".join(
    f"abs(coalesce(sum({_q(c)}), 0)) AS {n}" for c, n in zip(QUARTER_COLUMNS, QUARTER_NAMES))
ANNUAL_MEASURE_SQL = ("abs(coalesce(sum(" + " + ".join(_q(c) for c in MONTH_COLUMNS)
                      + f"), 0)) AS {ANNUAL_NAME}")
ALL_MEASURES_SQL = f"{MONTH_MEASURES_SQL}, {QUARTER_MEASURES_SQL}, {ANNUAL_MEASURE_SQL}"
MONTH_LIST_SQL = ", ".join(MONTH_NAMES)
MONTH_INDEX_SQL = "list_position([" + ", ".join(f"'{n}'" for n in MONTH_NAMES) + "], {col})"
KEEP_NOT_BUDGET_SQL = f"\"Nombre_Cia\" <> '{BUDGET_COMPANY}'"


def _keys(keys) -> str:
    return ", ".join(_q(k) for k in keys)


def _long_fact_sql(label: str, keys) -> str:
    return (f"SELECT {_keys(keys)}, MES, TOTAL_MES FROM ("
            f"SELECT {_keys(keys)}, {MONTH_MEASURES_SQL} FROM ({CLEANED_LEDGER_SQL}) "
            f"WHERE \"Nivel1\" = '{label}' AND {KEEP_NOT_BUDGET_SQL} GROUP BY ALL) "
            f"UNPIVOT (TOTAL_MES FOR MES IN ({MONTH_LIST_SQL}))")


# ---------------------------------------------------------------- clean
def ledger_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ledger with missing-value tokens nulled and accents folded."""
    return cleaned_ledger(spark, tables_dir)


LEDGER_CLEAN_SQL = CLEANED_LEDGER_SQL


# ---------------------------------------------------------------- facts
def cost_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long monthly cost fact at nine keys, budget rows excluded."""
    return build_cost_fact(cleaned_ledger(spark, tables_dir))


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long monthly sales fact at five keys, budget rows excluded."""
    return build_sales_fact(cleaned_ledger(spark, tables_dir))


COST_FACT_SQL = _long_fact_sql(COST_LABEL, COST_KEYS)
SALES_FACT_SQL = _long_fact_sql(SALES_LABEL, SALES_KEYS)


def month_report_march(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot check of one month: the cost fact's March rows."""
    return filter_month(cost_fact(spark, tables_dir), "MARZO")


MONTH_REPORT_MARCH_SQL = f"SELECT * FROM ({COST_FACT_SQL}) WHERE MES = 'MARZO'"


# ---------------------------------------------------------------- ratios
def _facts(spark, tables_dir):
    ledger = cleaned_ledger(spark, tables_dir)
    return build_cost_fact(ledger), build_sales_fact(ledger)


def calendar_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (Periodo, territory) pairs of the cost fact."""
    return measures.calendar(cost_fact(spark, tables_dir))


_PERIOD_SQL = "make_date(\"Ano\", " + MONTH_INDEX_SQL.format(col="MES") + ", 1)"
CALENDAR_PERIODS_SQL = (f"SELECT DISTINCT {_PERIOD_SQL} AS Periodo, \"Pais_Territorio_Negocio\" "
                        f"FROM ({COST_FACT_SQL})")


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar rows with their text key: territory then ISO date, no separator."""
    cal = calendar_periods(spark, tables_dir)
    return cal.withColumn("idperiodo", period_key(F.col(L.territory), F.col(L.period_date)))


PERIOD_KEYS_SQL = (f"SELECT Periodo, \"Pais_Territorio_Negocio\", coalesce(\"Pais_Territorio_Negocio\", '') "
                   f"|| strftime(Periodo, '%Y-%m-%d') AS idperiodo FROM ({CALENDAR_PERIODS_SQL})")


def _ratio_sql(grain_sql: list[str], names: list[str], scale: str = "", ratio: str = "cost_to_sales") -> str:
    sel_c = ", ".join(f"{g} AS {n}" for g, n in zip(grain_sql, names))
    group = ", ".join(names)
    on = " AND ".join(f"c.{n} IS NOT DISTINCT FROM s.{n}" for n in names)
    return (f"WITH c AS (SELECT {sel_c}, sum(TOTAL_MES) AS cost_total FROM ({COST_FACT_SQL}) GROUP BY {group}), "
            f"s AS (SELECT {sel_c}, sum(TOTAL_MES) AS sales_total FROM ({SALES_FACT_SQL}) GROUP BY {group}) "
            f"SELECT {', '.join('c.' + n for n in names)}, cost_total, sales_total, "
            f"CASE WHEN sales_total IS NULL OR sales_total = 0 THEN 0 ELSE {scale}cost_total / sales_total END "
            f"AS {ratio} FROM c LEFT JOIN s ON {on}")


def cost_to_sales_by_territory_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total cost over total sales per territory and month, driven by cost territory-months."""
    c, s = _facts(spark, tables_dir)
    return measures.cost_to_sales(c, s, [L.territory, L.period_date])


COST_TO_SALES_BY_TERRITORY_MONTH_SQL = _ratio_sql(
    ['"Pais_Territorio_Negocio"', _PERIOD_SQL], ["Pais_Territorio_Negocio", "Periodo"])


def cost_to_sales_by_unit_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-to-sales fraction per month and business unit."""
    c, s = _facts(spark, tables_dir)
    return measures.cost_to_sales(c, s, [L.period_date, L.unit])


COST_TO_SALES_BY_UNIT_MONTH_SQL = _ratio_sql([_PERIOD_SQL, '"Negocio"'], ["Periodo", "Negocio"])


def cost_to_sales_by_year_territory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-to-sales fraction per year and territory."""
    c, s = _facts(spark, tables_dir)
    return measures.cost_to_sales(c, s, [L.year, L.territory])


COST_TO_SALES_BY_YEAR_TERRITORY_SQL = _ratio_sql(
    ['"Ano"', '"Pais_Territorio_Negocio"'], ["Ano", "Pais_Territorio_Negocio"])


def cost_share_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost as a percentage of sales per month, business unit and product line."""
    c, s = _facts(spark, tables_dir)
    return measures.cost_to_sales(c, s, [L.period_date, L.unit, L.line],
                                  ratio_name="cost_share_pct", scale=100.0)


COST_SHARE_BY_LINE_SQL = _ratio_sql([_PERIOD_SQL, '"Negocio"', '"Linea"'], ["Periodo", "Negocio", "Linea"],
                                    scale="100 * ", ratio="cost_share_pct")


def cost_to_sales_grand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cost over all sales, as the measure gives with no filter selected."""
    c, s = _facts(spark, tables_dir)
    return measures.grand_cost_to_sales(c, s)


COST_TO_SALES_GRAND_SQL = (
    f"WITH t AS (SELECT (SELECT coalesce(sum(TOTAL_MES), 0) FROM ({COST_FACT_SQL})) AS cost_total, "
    f"(SELECT coalesce(sum(TOTAL_MES), 0) FROM ({SALES_FACT_SQL})) AS sales_total) "
    f"SELECT cost_total, sales_total, CASE WHEN sales_total = 0 THEN 0 ELSE cost_total / sales_total END "
    f"AS cost_to_sales FROM t")


def sales_without_cost_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory-months with sales but no cost rows, which keyed ratios cannot reach."""
    c, s = _facts(spark, tables_dir)
    return measures.sales_without_cost(c, s)


SALES_WITHOUT_COST_PERIODS_SQL = (
    f"SELECT s.* FROM (SELECT \"Pais_Territorio_Negocio\", {_PERIOD_SQL} AS Periodo, sum(TOTAL_MES) AS sales_total, "
    f"count(*) AS sales_rows FROM ({SALES_FACT_SQL}) GROUP BY ALL) s "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({CALENDAR_PERIODS_SQL}) k WHERE k.Periodo = s.Periodo AND "
    f"k.\"Pais_Territorio_Negocio\" IS NOT DISTINCT FROM s.\"Pais_Territorio_Negocio\")")


def cost_ratio_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the monthly ratio per territory."""
    ratios = cost_to_sales_by_territory_month(spark, tables_dir)
    return measures.ratio_percentiles(ratios, [L.territory])


# ---------------------------------------------------------------- reports
def _wide_sql(keys, where: str, measures_sql: str = ALL_MEASURES_SQL) -> str:
    select_keys = f"{_keys(keys)}, " if keys else ""
    group = f" GROUP BY {_keys(keys)}" if keys else ""
    where = f" WHERE {where}" if where else ""
    return f"SELECT {select_keys}{measures_sql} FROM ({CLEANED_LEDGER_SQL}){where}{group}"


_REPORT_KEYS = ["Ano", "Negocio", "Nivel1"]


def ledger_report_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide P&L report per year, unit and top account, budget rows excluded, sorted by keys."""
    return period_totals(cleaned_ledger(spark, tables_dir).where(not_budget()), _REPORT_KEYS).orderBy(*_REPORT_KEYS)


LEDGER_REPORT_WIDE_SQL = _wide_sql(_REPORT_KEYS, KEEP_NOT_BUDGET_SQL)


def ledger_report_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report in long form, one row per group and period label (17 per group)."""
    return by_period(period_totals(cleaned_ledger(spark, tables_dir).where(not_budget()), _REPORT_KEYS))


LEDGER_REPORT_LONG_SQL = (
    f"SELECT * FROM ({LEDGER_REPORT_WIDE_SQL}) UNPIVOT (TOTAL_MES FOR MES IN "
    f"({MONTH_LIST_SQL}, {', '.join(QUARTER_NAMES)}, {ANNUAL_NAME}))")


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve monthly absolute totals per year and territory, no filter."""
    totals = period_totals(cleaned_ledger(spark, tables_dir), [L.year, L.territory], L.month_names)
    return totals.orderBy(L.year, L.territory)


MONTHLY_TOTALS_SQL = _wide_sql(["Ano", "Pais_Territorio_Negocio"], "", MONTH_MEASURES_SQL)


def quarterly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute totals of the stored quarters per year and business unit, no filter."""
    return period_totals(cleaned_ledger(spark, tables_dir), [L.year, L.unit], L.quarter_names).orderBy(L.year, L.unit)


QUARTERLY_TOTALS_SQL = _wide_sql(["Ano", "Negocio"], "", QUARTER_MEASURES_SQL)


def annual_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute annual cost per year, unit and line, budget rows excluded."""
    keys = [L.year, L.unit, L.line]
    return period_totals(account_rows(cleaned_ledger(spark, tables_dir), L.cost_label), keys, [L.annual_name]).orderBy(*keys)


ANNUAL_TOTAL_SQL = _wide_sql(["Ano", "Negocio", "Linea"],
                             f"\"Nivel1\" = '{COST_LABEL}' AND {KEEP_NOT_BUDGET_SQL}", ANNUAL_MEASURE_SQL)


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of ledger-wide absolute totals, no filter, no grouping."""
    return period_totals(cleaned_ledger(spark, tables_dir))


GRAND_TOTALS_SQL = _wide_sql([], "")


def filtered_report_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide report from 2022 on per year and top account, budget rows excluded."""
    recent = cleaned_ledger(spark, tables_dir).where((F.col(L.year) >= 2022) & not_budget())
    return period_totals(recent, [L.year, L.account]).orderBy(L.year, L.account)


FILTERED_REPORT_COMPARE_SQL = _wide_sql(["Ano", "Nivel1"], f"\"Ano\" >= 2022 AND {KEEP_NOT_BUDGET_SQL}")


def cost_breakdown_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide cost report per year and cost sub-accounts (levels 2 and 3)."""
    keys = [L.year, "Nivel2", "Nivel3"]
    return period_totals(account_rows(cleaned_ledger(spark, tables_dir), L.cost_label), keys).orderBy(*keys)


COST_BREAKDOWN_BY_ACCOUNT_SQL = _wide_sql(["Ano", "Nivel2", "Nivel3"],
                                          f"\"Nivel1\" = '{COST_LABEL}' AND {KEEP_NOT_BUDGET_SQL}")


def sales_by_territory_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and annual absolute sales per year and territory, budget rows excluded."""
    sales = account_rows(cleaned_ledger(spark, tables_dir), L.sales_label)
    return period_totals(sales, [L.year, L.territory], [*L.month_names, L.annual_name]).orderBy(L.year, L.territory)


SALES_BY_TERRITORY_YEAR_SQL = _wide_sql(["Ano", "Pais_Territorio_Negocio"],
                                        f"\"Nivel1\" = '{SALES_LABEL}' AND {KEEP_NOT_BUDGET_SQL}",
                                        f"{MONTH_MEASURES_SQL}, {ANNUAL_MEASURE_SQL}")


# ---------------------------------------------------------------- audits
def ledger_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of identical ledger rows (all 37 columns), with their size."""
    return audits.duplicate_rows(raw_ledger(spark, tables_dir))


LEDGER_DUPLICATE_AUDIT_SQL = (
    f"SELECT *, count(*) AS copies FROM pyg_ledger GROUP BY ALL HAVING count(*) >= 2")


def quarter_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per year and quarter whose stored quarter disagrees with its months."""
    return audits.quarter_consistency(raw_ledger(spark, tables_dir))


def _quarter_sql(q: int) -> str:
    months = [_q(m) for m in MONTH_COLUMNS[3 * (q - 1): 3 * q]]
    msum = " + ".join(f"coalesce({m}, 0)" for m in months)
    stored = _q(QUARTER_COLUMNS[q - 1])
    bad = (f"CASE WHEN {stored} IS NULL THEN coalesce({', '.join(months)}) IS NOT NULL "
           f"ELSE abs({stored} - ({msum})) > 0.005 END")
    return (f"SELECT \"Ano\", {q} AS quarter, count(*) AS rows, count(*) FILTER (WHERE {bad}) AS mismatched, "
            f"coalesce(sum({stored}), 0) AS stored_total, coalesce(sum({msum}), 0) AS months_total "
            f"FROM pyg_ledger GROUP BY \"Ano\"")


QUARTER_CONSISTENCY_CHECK_SQL = " UNION ALL ".join(_quarter_sql(q) for q in range(1, 5))


def budget_exclusion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the budget filter removes per top-level account, budget and unnamed apart."""
    return audits.budget_exclusion(cleaned_ledger(spark, tables_dir))


BUDGET_EXCLUSION_AUDIT_SQL = (
    f"SELECT \"Nivel1\", count(*) AS rows, count(*) FILTER (WHERE \"Nombre_Cia\" = '{BUDGET_COMPANY}') AS budget_rows, "
    f"count(*) FILTER (WHERE \"Nombre_Cia\" IS NULL) AS null_company_rows, "
    f"count(*) FILTER (WHERE \"Nombre_Cia\" <> '{BUDGET_COMPANY}') AS kept_rows "
    f"FROM ({CLEANED_LEDGER_SQL}) GROUP BY \"Nivel1\"")


def label_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level labels equal to the sales or cost label up to case and spacing only."""
    return audits.label_variants(cleaned_ledger(spark, tables_dir))


LABEL_VARIANT_AUDIT_SQL = (
    f"SELECT nivel1_value, canonical, rows FROM (SELECT \"Nivel1\" AS nivel1_value, "
    f"upper(regexp_replace(trim(\"Nivel1\", ' '), ' +', ' ', 'g')) AS norm, count(*) AS rows "
    f"FROM ({CLEANED_LEDGER_SQL}) GROUP BY 1, 2) JOIN (VALUES ('{SALES_LABEL}'), ('{COST_LABEL}')) v(canonical) "
    f"ON norm = canonical WHERE nivel1_value NOT IN ('{SALES_LABEL}', '{COST_LABEL}')")


def fold_change_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text values the staging clean changes, per column, with their row counts."""
    return audits.fold_changes(raw_ledger(spark, tables_dir))


def _fold_change_sql() -> str:
    parts = []
    for f in LEDGER_SCHEMA.fields:
        if f.dataType.typeName() != "string":
            continue
        clean = _clean_sql_expr(f.name).rsplit(" AS ", 1)[0]
        parts.append(f"SELECT '{f.name}' AS column_name, {_q(f.name)} AS raw_value, {clean} AS clean_value, "
                     f"count(*) AS rows FROM pyg_ledger WHERE {_q(f.name)} IS NOT NULL "
                     f"AND ({clean}) IS DISTINCT FROM {_q(f.name)} GROUP BY 1, 2, 3")
    return " UNION ALL ".join(parts)


FOLD_CHANGE_AUDIT_SQL = _fold_change_sql()


def serving_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the cost serving table written twice, with copies and id range."""
    return audits.serving_duplicates(read_table(spark, tables_dir, "served_cost_long"))


SERVING_DUPLICATE_AUDIT_SQL = (
    "SELECT ano, negocio, linea, pais_territorio_negocio, nivel1, nivel2, nivel3, nivel4, nivel9, mes, "
    "total_mes, count(*) AS copies, min(id) AS min_id, max(id) AS max_id FROM served_cost_long "
    "GROUP BY ALL HAVING count(*) >= 2")


def period_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row of the long cost serving table plus the first day of its month."""
    t = read_table(spark, tables_dir, "served_cost_long")
    return t.withColumn("periodo", period_date(F.col("ano"), F.col("mes")))


PERIOD_DATES_SQL = ("SELECT *, make_date(ano, " + MONTH_INDEX_SQL.format(col="mes")
                    + ", 1) AS periodo FROM served_cost_long")


def cost_to_sales_by_line_territory_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-to-sales fraction per month, territory, business unit and line.

    The finest grain both facts share: it shows which product lines drive a
    territory's monthly ratio. Driven from the cost side like every keyed ratio.
    """
    c, s = _facts(spark, tables_dir)
    return measures.cost_to_sales(c, s, [L.period_date, L.territory, L.unit, L.line])


COST_TO_SALES_BY_LINE_TERRITORY_MONTH_SQL = _ratio_sql(
    [_PERIOD_SQL, '"Pais_Territorio_Negocio"', '"Negocio"', '"Linea"'],
    ["Periodo", "Pais_Territorio_Negocio", "Negocio", "Linea"])


# ---------------------------------------------------------------- trends
def cost_share_change_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost as a percentage of sales per unit and line, against the month before and a year earlier."""
    return trends.share_changes(cost_share_by_line(spark, tables_dir), "cost_share_pct")


def _earlier_share_sql(name: str, months: int) -> str:
    return (f"LEFT JOIN s {name} ON {name}.Periodo = s.Periodo - INTERVAL {months} MONTH "
            f"AND {name}.Negocio IS NOT DISTINCT FROM s.Negocio AND {name}.Linea IS NOT DISTINCT FROM s.Linea")


COST_SHARE_CHANGE_BY_LINE_SQL = (
    f"WITH s AS (SELECT * FROM ({COST_SHARE_BY_LINE_SQL})) SELECT s.Periodo, s.Negocio, s.Linea, s.cost_share_pct, "
    f"m.cost_share_pct AS previous_month_pct, s.cost_share_pct - m.cost_share_pct AS month_change, "
    f"y.cost_share_pct AS previous_year_pct, s.cost_share_pct - y.cost_share_pct AS year_change "
    f"FROM s {_earlier_share_sql('m', 1)} {_earlier_share_sql('y', 12)}")


def budget_variance_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual cost and sales against the budget per month, business unit and line."""
    return trends.budget_variance(cleaned_ledger(spark, tables_dir))


def _side_sql(name: str, fact_sql: str) -> str:
    return (f"SELECT {_PERIOD_SQL} AS Periodo, \"Negocio\", \"Linea\", \"Nivel1\", '{name}' AS side, TOTAL_MES "
            f"FROM ({fact_sql})")


_BUDGET_ONLY_SQL = f"\"Nombre_Cia\" = '{BUDGET_COMPANY}'"
BUDGET_VARIANCE_BY_LINE_SQL = (
    "SELECT Periodo, \"Negocio\", \"Linea\", \"Nivel1\", actual, budget, "
    "coalesce(actual, 0) - coalesce(budget, 0) AS variance, "
    "CASE WHEN coalesce(budget, 0) = 0 THEN 0 ELSE 100 * actual / budget END AS achieved_pct FROM ("
    "SELECT Periodo, \"Negocio\", \"Linea\", \"Nivel1\", sum(TOTAL_MES) FILTER (WHERE side = 'actual') AS actual, "
    "sum(TOTAL_MES) FILTER (WHERE side = 'budget') AS budget FROM ("
    + " UNION ALL ".join([
        _side_sql("actual", COST_FACT_SQL), _side_sql("actual", SALES_FACT_SQL),
        _side_sql("budget", COST_FACT_SQL.replace(KEEP_NOT_BUDGET_SQL, _BUDGET_ONLY_SQL)),
        _side_sql("budget", SALES_FACT_SQL.replace(KEEP_NOT_BUDGET_SQL, _BUDGET_ONLY_SQL))])
    + ") GROUP BY ALL)")


def cost_growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost accounts of each business unit, ranked by their rise against the year before."""
    return trends.growth_drivers(cost_fact(spark, tables_dir))


COST_GROWTH_DRIVERS_SQL = (
    f"WITH t AS (SELECT \"Ano\", \"Negocio\", \"Nivel2\", \"Nivel3\", sum(TOTAL_MES) AS total FROM ({COST_FACT_SQL}) "
    "GROUP BY ALL), units AS (SELECT DISTINCT a.\"Ano\", a.\"Negocio\" FROM t a JOIN t b ON b.\"Ano\" = a.\"Ano\" - 1 "
    "AND a.\"Negocio\" IS NOT DISTINCT FROM b.\"Negocio\"), accounts AS (SELECT DISTINCT u.*, t.\"Nivel2\", t.\"Nivel3\" "
    "FROM units u JOIN t ON t.\"Ano\" IN (u.\"Ano\", u.\"Ano\" - 1) AND t.\"Negocio\" IS NOT DISTINCT FROM u.\"Negocio\"), "
    "c AS (SELECT a.*, coalesce(n.total, 0) AS cost, coalesce(p.total, 0) AS previous_cost FROM accounts a "
    + " ".join(f"LEFT JOIN t {x} ON {x}.\"Ano\" = a.\"Ano\" - {back} AND " + " AND ".join(
        f"{x}.\"{k}\" IS NOT DISTINCT FROM a.\"{k}\"" for k in ("Negocio", "Nivel2", "Nivel3")) for x, back in (("n", 0), ("p", 1)))
    + ") SELECT *, cost - previous_cost AS change, rank() OVER (PARTITION BY \"Ano\", \"Negocio\" "
    "ORDER BY round(cost - previous_cost, 4) DESC) AS growth_rank FROM c")


CUBE_DIMENSIONS = {"territory_total": L.territory, "unit_total": L.unit, "line_total": L.line}


def cost_to_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost-to-sales fraction with every subtotal: any of territory, unit and line, by month, by year and overall."""
    return measures.cost_to_sales_cube(*_facts(spark, tables_dir), CUBE_DIMENSIONS)


def _grains(names: list[str]) -> list[list[str]]:
    return [[]] if not names else [g for rest in _grains(names[1:]) for g in ([names[0], *rest], rest)]


COST_TO_SALES_CUBE_SQL = f"""
WITH amounts AS (
  SELECT "Ano", {_PERIOD_SQL} AS Periodo, {", ".join(f'"{c}"' for c in CUBE_DIMENSIONS.values())}, TOTAL_MES AS cost, NULL AS sale
  FROM ({COST_FACT_SQL})
  UNION ALL
  SELECT "Ano", {_PERIOD_SQL}, {", ".join(f'"{c}"' for c in CUBE_DIMENSIONS.values())}, NULL, TOTAL_MES FROM ({SALES_FACT_SQL}))
SELECT CASE WHEN GROUPING(Periodo) = 0 THEN 'month' WHEN GROUPING("Ano") = 0 THEN 'year' ELSE 'all' END AS period_grain, "Ano", Periodo,
  {", ".join(f'GROUPING("{c}") = 1 AS {flag}, "{c}"' for flag, c in CUBE_DIMENSIONS.items())},
  sum(cost) AS cost_total, sum(sale) AS sales_total, CASE WHEN coalesce(sum(sale), 0) = 0 THEN 0 ELSE sum(cost) / sum(sale) END AS cost_to_sales
FROM amounts
GROUP BY GROUPING SETS ({", ".join("(" + ", ".join(f'"{c}"' for c in [*period, *some]) + ")"
                                   for period in (["Ano", "Periodo"], ["Ano"], []) for some in _grains(list(CUBE_DIMENSIONS.values())))})
HAVING count(cost) > 0"""


LEVELS = [f"Nivel{n}" for n in range(1, 10)]


def account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profit-and-loss statement for drilling down: every account of each year with its totals, without budget rows."""
    return build_account_statement(cleaned_ledger(spark, tables_dir).where(not_budget()), LEVELS)


ACCOUNT_STATEMENT_SQL = " UNION ALL ".join(
    f"""SELECT "Ano", {n} AS level, {", ".join(f'"{c}"' if k < n else f'NULL AS "{c}"' for k, c in enumerate(LEVELS))},
    {", ".join(f'abs(coalesce(sum("{c}"), 0)) AS {m}' for c, m in zip(MONTH_COLUMNS, MONTH_NAMES))},
    {" + ".join(f'coalesce(sum("{c}"), 0)' for c in MONTH_COLUMNS)} AS net_amount
    FROM ({CLEANED_LEDGER_SQL}) WHERE "{LEVELS[n - 1]}" IS NOT NULL AND "Nombre_Cia" <> '{BUDGET_COMPANY}'
    GROUP BY "Ano", {", ".join(f'"{c}"' for c in LEVELS[:n])}""" for n in range(1, 10))
