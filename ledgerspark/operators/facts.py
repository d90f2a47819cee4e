"""The two long monthly facts that feed the serving tables.

Both keep one top-level account label (compared exactly, so label variants
drop out) and drop budget rows with SQL ``!=``, which also drops rows with no
company name. Costs are kept at nine keys, sales at five; every group has
exactly twelve month rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout
from ledgerspark.operators.report import by_period, not_budget, period_totals


def account_rows(ledger: DataFrame, label: str, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows of one top-level account, without budget rows."""
    return ledger.where((F.col(layout.account) == label) & not_budget(layout))


def cost_fact(ledger: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Absolute monthly cost per year, unit, line, territory and levels 1-4, 9."""
    costs = account_rows(ledger, layout.cost_label, layout)
    return by_period(period_totals(costs, layout.cost_keys, layout.month_names, layout), layout)


def sales_fact(ledger: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Absolute monthly sales per year, unit, line and territory."""
    sales = account_rows(ledger, layout.sales_label, layout)
    return by_period(period_totals(sales, layout.sales_keys, layout.month_names, layout), layout)


def planned_and_actual(ledger: DataFrame, label: str, keys: Sequence[str],
                       layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One account's long fact for companies and for the budget at once, told apart by ``is_budget``.

    Rows with no company name are neither.
    """
    rows = ledger.where((F.col(layout.account) == label) & F.col(layout.company_name).isNotNull())
    marked = rows.withColumn("is_budget", F.col(layout.company_name) == layout.budget_company)
    return by_period(period_totals(marked, [*keys, "is_budget"], layout.month_names, layout), layout)
