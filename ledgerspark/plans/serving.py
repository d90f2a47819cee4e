"""Jobs that fill and maintain the serving tables.

Each job works in its own freshly created database, so runs never disturb one
another, and returns the table as it stands after the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.layout import COST_KEYS, DEFAULT_LAYOUT as L, MONTH_NAMES, QUARTER_NAMES, SALES_KEYS
from ledgerspark.operators.facts import account_rows
from ledgerspark.operators.report import by_period, not_budget, period_totals
from ledgerspark.operators.serving import LoadRejected, ServingStore
from ledgerspark.plans.reports import (
    ALL_MEASURES_SQL, CLEANED_LEDGER_SQL, COST_FACT_SQL, KEEP_NOT_BUDGET_SQL, SALES_FACT_SQL,
    cleaned_ledger, cost_fact, sales_fact,
)
from ledgerspark.sources.tables import read_table

log = logging.getLogger(__name__)

COST_TABLE = "costos_totales_largo"
SALES_TABLE = "ventas_largo"
WIDE_TABLE = "pyg_ancho"
EXISTING_TABLE = "served_cost_long"


def _with_existing(spark: SparkSession, tables_dir: str, table: str = COST_TABLE) -> ServingStore:
    store = ServingStore.fresh(spark)
    store.adopt_long(read_table(spark, tables_dir, EXISTING_TABLE), table)
    return store


def cost_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the long cost fact into an empty cost serving table with ids 1 to n."""
    store = ServingStore.fresh(spark)
    n = store.load_long(cost_fact(spark, tables_dir), COST_TABLE)
    log.info("loaded %d rows into %s", n, COST_TABLE)
    return store.read(COST_TABLE)


def sales_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the long sales fact (missing levels as nulls) into an empty sales serving table."""
    store = ServingStore.fresh(spark)
    n = store.load_long(sales_fact(spark, tables_dir), SALES_TABLE)
    log.info("loaded %d rows into %s", n, SALES_TABLE)
    return store.read(SALES_TABLE)


def wide_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide report at the serving grain: every account, budget rows excluded."""
    return period_totals(cleaned_ledger(spark, tables_dir).where(not_budget()), L.cost_keys)


def wide_report_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the wide report into an empty wide serving table with ids in key order."""
    store = ServingStore.fresh(spark)
    n = store.load_wide(wide_report(spark, tables_dir), WIDE_TABLE)
    log.info("loaded %d rows into %s", n, WIDE_TABLE)
    return store.read(WIDE_TABLE)


def serving_id_continuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the cost fact to the existing cost table, ids continuing after the largest."""
    store = _with_existing(spark, tables_dir)
    store.load_long(cost_fact(spark, tables_dir), COST_TABLE, mode="append")
    return store.read(COST_TABLE)


def served_year_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the years of the new cost fact in the existing cost table; other years stay."""
    store = _with_existing(spark, tables_dir)
    removed, added = store.replace_years(cost_fact(spark, tables_dir), COST_TABLE)
    log.info("replaced years in %s: %d rows removed, %d added", COST_TABLE, removed, added)
    return store.read(COST_TABLE)


def cost_by_unit_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long monthly cost report grouped by business unit alone: it has no year."""
    return by_period(period_totals(account_rows(cleaned_ledger(spark, tables_dir), L.cost_label), [L.unit], L.month_names))


def ungrouped_year_load_rejection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try to load a report without a year; the load is refused and the table stays intact."""
    store = _with_existing(spark, tables_dir)
    try:
        store.load_long(cost_by_unit_long(spark, tables_dir), COST_TABLE)
    except LoadRejected as exc:
        log.info("load refused: %s", exc)
    else:
        raise AssertionError("a report without a year was loaded")
    return store.read(COST_TABLE)


def serving_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the cost table (here holding the old loads) and load the cost fact afresh."""
    store = _with_existing(spark, tables_dir)
    store.reload_long(cost_fact(spark, tables_dir), COST_TABLE)
    return store.read(COST_TABLE)


def serving_table_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of a store holding the old cost loads and both tables of a full run, with row counts."""
    from ledgerspark.plans.full_run import run_full
    store = ServingStore.fresh(spark)
    store.adopt_long(read_table(spark, tables_dir, EXISTING_TABLE), EXISTING_TABLE)
    run_full(spark, read_table(spark, tables_dir, "ledger_archives"),
             read_table(spark, tables_dir, "archive_keys"), store)
    return store.summary()


# A question a reporting user asks of the serving store: cost per year and month.
SERVING_EXAMPLE_QUERY = (
    "SELECT ano, mes, count(*) AS n_rows, sum(total_mes) AS total "
    "FROM served_cost_long WHERE ano >= :from_year GROUP BY ano, mes")


def serving_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a caller's SQL (with named parameters) over the serving tables."""
    store = ServingStore.fresh(spark)
    store.adopt_long(read_table(spark, tables_dir, EXISTING_TABLE), EXISTING_TABLE)
    return store.sql(SERVING_EXAMPLE_QUERY, {"from_year": 0})


SERVING_SQL_QUERY_SQL = (
    "SELECT ano, mes, count(*) AS n_rows, sum(total_mes) AS total "
    "FROM served_cost_long WHERE ano >= 0 GROUP BY ano, mes")


# ---------------------------------------------------------------- SQL statements
def _serving_sql() -> dict[str, str]:
    labels = ", ".join(f"'{n}'" for n in (*MONTH_NAMES, *QUARTER_NAMES, "TOTAL_ANUAL"))
    keys = ["ano", "negocio", "linea", "pais_territorio_negocio", "nivel1", "nivel2", "nivel3", "nivel4", "nivel9"]
    by_keys = ", ".join(f"{k} NULLS FIRST" for k in keys)
    month_major = f"coalesce(list_position([{labels}], mes), 18), mes, {by_keys}"
    cols = ", ".join(keys + ["mes", "total_mes"])

    def long_of(fact_sql: str, have: list[str]) -> str:
        exprs = []
        for k in keys:
            src = next((h for h in have if h.lower() == k), None)
            exprs.append(f'"{src}" AS {k}' if src else f"CAST(NULL AS VARCHAR) AS {k}")
        return f"SELECT {', '.join(exprs)}, MES AS mes, TOTAL_MES AS total_mes FROM ({fact_sql})"

    cost_long = long_of(COST_FACT_SQL, list(COST_KEYS))
    sales_long = long_of(SALES_FACT_SQL, list(SALES_KEYS))

    def numbered(src: str, start: str = "0") -> str:
        return f"SELECT {start} + row_number() OVER (ORDER BY {month_major}) AS id, {cols} FROM ({src})"

    existing = f"SELECT id, {cols} FROM served_cost_long"
    next_id = "(SELECT max(id) FROM served_cost_long)"
    wide_cols = ", ".join(f"{n} AS {n.lower()}" for n in (*MONTH_NAMES, *QUARTER_NAMES, "TOTAL_ANUAL"))
    wide = (f"SELECT {', '.join(chr(34) + k + chr(34) + ' AS ' + k.lower() for k in COST_KEYS)}, {wide_cols} "
            f"FROM (SELECT {', '.join(chr(34) + k + chr(34) for k in COST_KEYS)}, {ALL_MEASURES_SQL} "
            f"FROM ({CLEANED_LEDGER_SQL}) WHERE {KEEP_NOT_BUDGET_SQL} GROUP BY ALL)")
    wide_measures = ", ".join(n.lower() for n in (*MONTH_NAMES, *QUARTER_NAMES, "TOTAL_ANUAL"))
    return {
        "cost_fact_load": numbered(cost_long),
        "sales_fact_load": numbered(sales_long),
        "serving_reload": numbered(cost_long),
        "wide_report_load": (f"SELECT row_number() OVER (ORDER BY {by_keys}) AS id, {', '.join(keys)}, "
                             f"{wide_measures} FROM ({wide})"),
        "serving_id_continuation": f"{existing} UNION ALL {numbered(cost_long, next_id)}",
        "served_year_replace": (f"SELECT * FROM ({existing}) WHERE ano NOT IN (SELECT ano FROM ({cost_long})) "
                                f"UNION ALL {numbered(cost_long, next_id)}"),
        "ungrouped_year_load_rejection": existing,
    }


SERVING_SQL = _serving_sql()
COST_FACT_LOAD_SQL = SERVING_SQL["cost_fact_load"]
SALES_FACT_LOAD_SQL = SERVING_SQL["sales_fact_load"]
SERVING_RELOAD_SQL = SERVING_SQL["serving_reload"]
WIDE_REPORT_LOAD_SQL = SERVING_SQL["wide_report_load"]
SERVING_ID_CONTINUATION_SQL = SERVING_SQL["serving_id_continuation"]
SERVED_YEAR_REPLACE_SQL = SERVING_SQL["served_year_replace"]
UNGROUPED_YEAR_LOAD_REJECTION_SQL = SERVING_SQL["ungrouped_year_load_rejection"]
