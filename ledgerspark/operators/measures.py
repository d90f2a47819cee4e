"""Calendar and the cost-to-sales measure.

The measure is ``sum(cost) / sum(sales)`` at a chosen grain, 0 when sales are
null or 0. Costs are finer than sales, so both facts are first aggregated to
the grain and only then joined; joining raw facts would multiply sales. The
join is null-safe (a null territory matches only a null territory) and driven
from the cost side, as the calendar is built from costs: sales at a grain
value with no cost row are unreachable, and ``sales_without_cost`` lists them.

Both sides of the join are aggregates at the grain, so the join input is
bounded by the number of distinct grain values, never by the ledger size.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, functions as F

from ledgerspark.functions.arithmetic import safe_divide
from ledgerspark.functions.periods import period_date
from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout
from ledgerspark.operators.report import exact_sum


def with_period(fact: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the month's first day as ``Periodo`` to a long fact."""
    return fact.withColumn(layout.period_date,
                           period_date(F.col(layout.year), F.col(layout.period_label),
                                       layout.month_names))


def calendar(costs: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct (Periodo, territory) pairs of the cost fact."""
    return (with_period(costs, layout)
            .select(layout.period_date, layout.territory).distinct())


def _total_at(fact: DataFrame, grain: Sequence[str], name: str,
              layout: LedgerLayout) -> DataFrame:
    if layout.period_date in grain and layout.period_date not in fact.columns:
        fact = with_period(fact, layout)
    return fact.groupBy(*grain).agg(F.sum(layout.period_value).alias(name))


def cost_to_sales(costs: DataFrame, sales: DataFrame, grain: Sequence[str],
                  ratio_name: str = "cost_to_sales", scale: float = 1.0,
                  layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Cost total, sales total and their ratio per grain value of the cost fact."""
    grain = list(grain)
    if not grain:
        return grand_cost_to_sales(costs, sales, layout).withColumnRenamed("cost_to_sales", ratio_name)
    c = _total_at(costs, grain, "cost_total", layout).alias("c")
    s = _total_at(sales, grain, "sales_total", layout).alias("s")
    on = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in grain]
    joined = c.join(s, on, "left")
    ratio = safe_divide(F.col("cost_total"), F.col("sales_total"))
    if scale != 1.0:
        ratio = ratio * F.lit(scale)
    return joined.select(*[F.col(f"c.{k}").alias(k) for k in grain],
                         "cost_total", "sales_total", ratio.alias(ratio_name))


def cost_to_sales_cube(costs: DataFrame, sales: DataFrame, dimensions: dict[str, str],
                       layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The measure with every subtotal: by month, by year and overall, with any of ``dimensions``.

    ``dimensions`` maps the name of a flag to its column. The flag is true where
    a row covers all values of the column, which is then null; elsewhere a null is
    a value of its own. Both facts are read once and brought to the finest grain;
    all other grains are grouping sets of that. Rows are those that the cost fact has.
    """
    periods = {"month": [layout.year, layout.period_date], "year": [layout.year], "all": []}
    columns = [layout.year, layout.period_date, *dimensions.values()]

    def amounts(fact: DataFrame, own: str, other: str) -> DataFrame:
        finest = with_period(fact, layout).groupBy(*columns)
        return finest.agg(exact_sum(f"`{layout.period_value}`", fact.schema[layout.period_value].dataType).alias(own)).withColumn(
            other, F.lit(None).cast("decimal(38,4)"))

    both = amounts(costs, "cost_total", "sales_total").unionByName(amounts(sales, "sales_total", "cost_total"))
    chosen = [[c for c, kept in zip(dimensions.values(), picks) if kept] for picks in product((True, False), repeat=len(dimensions))]
    sets = [[F.col(c) for c in [*own, *some]] for own in periods.values() for some in chosen]
    totals = both.groupingSets(sets, *columns).agg(
        F.when(F.grouping(layout.period_date) == 0, "month").when(F.grouping(layout.year) == 0, "year").otherwise("all")
        .alias("period_grain"),
        *((F.grouping(c) == 1).alias(flag) for flag, c in dimensions.items()),
        F.sum("cost_total").cast("double").alias("cost_total"), F.sum("sales_total").cast("double").alias("sales_total"))
    return totals.where(F.col("cost_total").isNotNull()).select(
        "period_grain", layout.year, layout.period_date, *(c for pair in dimensions.items() for c in pair),
        "cost_total", "sales_total", safe_divide(F.col("cost_total"), F.col("sales_total")).alias("cost_to_sales"))


def grand_cost_to_sales(costs: DataFrame, sales: DataFrame,
                        layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row: all cost over all sales (every sales row counts, even unreachable ones)."""
    none = F.lit(None).cast("double")
    v = F.col(layout.period_value)
    both = (costs.select(v.alias("c"), none.alias("s"))
            .unionByName(sales.select(none.alias("c"), v.alias("s"))))
    totals = both.agg(F.coalesce(F.sum("c"), F.lit(0.0)).alias("cost_total"),
                      F.coalesce(F.sum("s"), F.lit(0.0)).alias("sales_total"))
    return totals.select(
        "cost_total", "sales_total",
        safe_divide(F.col("cost_total"), F.col("sales_total")).alias("cost_to_sales"))


def sales_without_cost(costs: DataFrame, sales: DataFrame,
                       layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Territory-months with sales but no cost row, with their sales total and row count."""
    grain = [layout.territory, layout.period_date]
    s = (with_period(sales, layout).groupBy(*grain)
         .agg(F.sum(layout.period_value).alias("sales_total"), F.count(F.lit(1)).alias("sales_rows")))
    cal = calendar(costs, layout)
    on = [s[k].eqNullSafe(cal[k]) for k in grain]
    return s.join(cal, on, "left_anti")


def ratio_percentiles(ratios: DataFrame, group: Sequence[str], value: str = "cost_to_sales",
                      accuracy: int = 10000) -> DataFrame:
    """Row count and approximate median and 90th percentile of ``value`` per group.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation
    before the shuffle), so a territory holding most periods costs no more
    memory than a small one; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx(value, [0.5, 0.9], accuracy)
    return (ratios.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("n_periods"), q.alias("_q"))
            .select(*group, "n_periods", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
