"""Absolute totals of ledger periods: months, stored quarters and the year.

Select rows first with ``ledger.where(...)``, name the keys and the periods
wanted, and sort or unpivot the result as needed::

    totals = period_totals(ledger.where(not_budget()), ["Ano", "Negocio"], ["ENERO", "TOTAL_ANUAL"])
    by_period(totals).orderBy("Ano", "MES")

Signed amounts net before the absolute value is taken (``abs(sum(x))``, never
``sum(abs(x))``), an empty or all-null sum counts as 0, and the annual total
adds each row's twelve months first, so a row with any null month adds
nothing. Quarters come from the stored quarter columns.

Sums are exact, so neither the order of rows nor their partitioning changes a
total: decimal amounts are summed as they are, and double amounts as whole
numbers of units and of ten-thousandths. Totals have the type of the amounts.

Plan shape: pruned Parquet scan with pushed filters, partial aggregate, one
exchange on the keys. Unpivoting comes after the aggregate, which keeps it 12
to 17 times smaller.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout

#: Ledger rows whose accounts of all levels a task sums up in memory.
ROWS_TOGETHER = 50_000


def not_budget(layout: LedgerLayout = DEFAULT_LAYOUT) -> Column:
    """True for rows of real companies; null, so not selected, where the company has no name."""
    return F.col(layout.company_name) != layout.budget_company


def period_names(layout: LedgerLayout = DEFAULT_LAYOUT) -> tuple[str, ...]:
    """Names of all periods: the months, the stored quarters and the year."""
    return (*layout.month_names, *layout.quarter_names, layout.annual_name)


def period_amount(name: str, layout: LedgerLayout = DEFAULT_LAYOUT) -> str:
    """SQL for the signed amount that a ledger row adds to a period."""
    if name == layout.annual_name:
        return "(" + " + ".join(f"`{c}`" for c in layout.month_columns) + ")"
    columns = (*layout.month_columns, *layout.quarter_columns)
    return f"`{columns[period_names(layout).index(name)]}`"


def summands(amount: str, kind: T.DataType) -> tuple[str, ...]:
    """SQL for what exact sums add up: decimal amounts themselves, else their whole units and their ten-thousandths."""
    if isinstance(kind, T.DecimalType):
        return (amount,)
    return f"floor({amount})", f"cast(round(({amount} - floor({amount})) * 10000) as bigint)"


def sum_of(whole: str, rest: str | None = None) -> Column:
    """Sum of summands as a decimal; null if there are none."""
    if rest is None:
        return F.expr(f"sum({whole})")
    return F.expr(f"cast(sum({whole}) as decimal(22,0)) + 0.0001 * cast(sum({rest}) as decimal(22,0))")


def exact_sum(amount: str, kind: T.DataType) -> Column:
    """Sum of signed amounts of type ``kind`` as a decimal; null if there are none."""
    return sum_of(*summands(amount, kind))


def signed_totals(ledger: DataFrame, keys: Iterable[str], periods: Iterable[str],
                  layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per group of ``keys`` with the signed total of each period as a decimal, null where there is no amount.

    Signed totals of parts of a ledger add up to those of the whole.
    """
    kind = ledger.schema[layout.month_columns[0]].dataType
    return ledger.groupBy(*keys).agg(*(exact_sum(period_amount(name, layout), kind).alias(name) for name in periods))


def absolute(name: str, kind: T.DataType) -> Column:
    """The absolute value of a signed total as ``kind``; 0 for null."""
    return F.expr(f"cast(coalesce(abs(`{name}`), 0) as {kind.simpleString()}) as `{name}`")


def period_totals(ledger: DataFrame, keys: Iterable[str] = (), periods: Iterable[str] | None = None,
                  layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per group of ``keys`` with the absolute total of each period, all seventeen by default.

    Without keys it is one row for the whole ledger, also for an empty one. Null
    keys form their own group.
    """
    keys, periods = list(keys), list(periods or period_names(layout))
    kind = ledger.schema[layout.month_columns[0]].dataType
    if isinstance(kind, T.DecimalType):
        kind = T.DecimalType(min(38, kind.precision + 10), kind.scale)
    totals = signed_totals(ledger, keys, periods, layout)
    return totals.select(*keys, *(absolute(name, kind) for name in periods))


def account_statement(ledger: DataFrame, levels: Sequence[str], layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every account of each year from the top level down, with its monthly totals and its signed ``net_amount``.

    An account at level ``n`` is a combination of the first ``n`` levels whose
    last one is filled; deeper levels are null. A task holds the accounts of all
    levels of its rows in memory, so rows are dealt out evenly, at most about
    ``ROWS_TOGETHER`` to a task, however large the ledger is.
    """
    months, money = layout.month_names, "decimal(38,4)"
    kind = ledger.schema[layout.month_columns[0]].dataType
    rows = ledger.select(layout.year, *levels, *layout.month_columns).repartition(max(1, math.ceil(ledger.count() / ROWS_TOGETHER)))
    parts = {m: {f"{m}_{k}": part for k, part in enumerate(summands(f"`{c}`", kind))} for m, c in zip(months, layout.month_columns)}
    amounts = rows.select(layout.year, *levels, *(F.expr(part).alias(name) for own in parts.values() for name, part in own.items()))
    each = amounts.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(len(levels)))))
    each = each.where(F.get(F.array(*levels), F.col("level") - 1).isNotNull())
    accounts = each.select(layout.year, "level", *(F.when(F.col("level") >= n, F.col(c)).alias(c) for n, c in enumerate(levels, 1)),
                           *(name for own in parts.values() for name in own))
    totals = accounts.groupBy(layout.year, "level", *levels).agg(*(sum_of(*own).cast(money).alias(m) for m, own in parts.items()))
    net = " + ".join(f"coalesce({m}, 0)" for m in months)
    return totals.select(layout.year, "level", *levels, *(absolute(m, kind) for m in months),
                         F.expr(f"cast({net} as {kind.simpleString()})").alias("net_amount"))


def by_period(totals: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """A row for each group and period of ``totals``: its keys, the period's name and its total."""
    names = set(period_names(layout))
    periods = [c for c in totals.columns if c in names]
    return totals.unpivot([c for c in totals.columns if c not in names], periods,
                          layout.period_label, layout.period_value)


def filter_month(long_report: DataFrame, month: str,
                 layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows of one period label of a long report."""
    return long_report.filter(F.col(layout.period_label) == F.lit(month))
