"""How cost develops: against earlier months, earlier years and the budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout
from ledgerspark.operators.facts import planned_and_actual
from ledgerspark.operators.measures import with_period


def share_changes(shares: DataFrame, value: str, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each unit's and line's monthly ``value`` against exactly one and exactly twelve months earlier.

    A month that is missing gives null; the nearest other month doesn't stand in
    for it. A window holds one line's months.
    """
    month = F.year(layout.period_date) * 12 + F.month(layout.period_date)
    months = Window.partitionBy(layout.unit, layout.line).orderBy(month)
    earlier = lambda n: F.first(value).over(months.rangeBetween(-n, -n))
    compared = shares.select(layout.period_date, layout.unit, layout.line, value,
                             earlier(1).alias("previous_month_pct"), earlier(12).alias("previous_year_pct"))
    return compared.select(
        layout.period_date, layout.unit, layout.line, value,
        "previous_month_pct", (F.col(value) - F.col("previous_month_pct")).alias("month_change"),
        "previous_year_pct", (F.col(value) - F.col("previous_year_pct")).alias("year_change"))


def budget_variance(ledger: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Actual cost and sales against the budget per month, unit and line.

    ``achieved_pct`` is 0 without a budget and null without actual amounts.
    """
    both = planned_and_actual(ledger, layout.cost_label, layout.cost_keys, layout).select(
        *layout.sales_keys, "is_budget", layout.period_label, layout.period_value).unionByName(
        planned_and_actual(ledger, layout.sales_label, layout.sales_keys, layout))
    total = lambda chosen: F.sum(F.when(chosen, F.col(layout.period_value)))
    actual, budget = F.col("actual"), F.col("budget")
    return (with_period(both, layout).groupBy(layout.period_date, layout.unit, layout.line, layout.account)
            .agg(total(~F.col("is_budget")).alias("actual"), total(F.col("is_budget")).alias("budget"))
            .withColumn("variance", F.coalesce(actual, F.lit(0.0)) - F.coalesce(budget, F.lit(0.0)))
            .withColumn("achieved_pct", F.when(budget.isNull() | (budget == 0), 0.0).otherwise(100 * actual / budget)))


def growth_drivers(costs: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Cost accounts of each unit ranked by how much they rose against the year before.

    A unit's year appears if the unit has costs in both years. Every row of the
    yearly totals counts for its own year and as the year before the next one,
    so one more aggregate compares them. Changes that agree to a ten-thousandth
    share a rank, as sums of doubles depend on the order of their rows.
    """
    unit_year, accounts = [layout.year, layout.unit], ["Nivel2", "Nivel3"]
    yearly = costs.groupBy(*unit_year, *accounts).agg(F.sum(layout.period_value).alias("total"))
    years = F.explode(F.array(
        F.struct(F.col(layout.year).alias("year"), F.col("total").alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col(layout.year) + 1).alias("year"), F.lit(None).cast("double").alias("now"), F.col("total").alias("before"))))
    compared = (yearly.select(layout.unit, *accounts, years.alias("y"))
                .groupBy(F.col("y.year").alias(layout.year), layout.unit, *accounts)
                .agg(F.sum("y.now").alias("now"), F.sum("y.before").alias("before")))
    whole = Window.partitionBy(*unit_year)
    known = compared.withColumn("_both", F.max("now").over(whole).isNotNull() & F.max("before").over(whole).isNotNull())
    changes = known.where("_both").select(
        *unit_year, *accounts, F.coalesce("now", F.lit(0.0)).alias("cost"), F.coalesce("before", F.lit(0.0)).alias("previous_cost"))
    changes = changes.withColumn("change", F.col("cost") - F.col("previous_cost"))
    return changes.withColumn("growth_rank", F.rank().over(whole.orderBy(F.desc(F.round("change", 4)))))
