"""Data-quality audits of the ledger and of the serving tables.

Each audit aggregates before it shuffles (partial hash aggregation), so a hot
group, such as one row repeated across a third of the ledger, collapses to a
single partial row per task instead of travelling through the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerspark.functions.text import clean_text, normalize_label
from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout


def duplicate_rows(df: DataFrame, columns: Sequence[str] | None = None,
                   count_name: str = "copies") -> DataFrame:
    """Each set of two or more rows equal in ``columns`` (null equals null), with its size."""
    cols = list(columns or df.columns)
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) >= 2))


def serving_duplicates(table: DataFrame, id_column: str = "id") -> DataFrame:
    """Rows of a serving table equal in every column but the id, with copies and id range."""
    cols = [c for c in table.columns if c != id_column]
    return (table.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(id_column).alias("min_id"), F.max(id_column).alias("max_id"))
            .filter(F.col("copies") >= 2))


def quarter_consistency(ledger: DataFrame, tolerance: float = 0.005,
                        layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per year and quarter: rows, rows whose stored quarter disagrees with its months, totals.

    A stored quarter disagrees when it is null while one of its months is
    not, or when it differs from the months' sum (nulls as 0) by more than
    ``tolerance``. All four quarters are aggregated in one pass, then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for q, stored_name in enumerate(layout.quarter_columns, start=1):
        months = layout.month_columns[3 * (q - 1): 3 * q]
        month_sum = sum((F.coalesce(F.col(m), F.lit(0.0)) for m in months[1:]),
                        F.coalesce(F.col(months[0]), F.lit(0.0)))
        stored = F.col(stored_name)
        any_month = F.coalesce(*[F.col(m) for m in months]).isNotNull()
        bad = (F.when(stored.isNull(), any_month)
               .otherwise(F.abs(stored - month_sum) > F.lit(tolerance)))
        aggs += [
            F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias(f"mismatched_{q}"),
            F.coalesce(F.sum(stored), F.lit(0.0)).alias(f"stored_total_{q}"),
            F.coalesce(F.sum(month_sum), F.lit(0.0)).alias(f"months_total_{q}"),
        ]
    per_year = ledger.groupBy(layout.year).agg(*aggs)
    quarters = F.explode(F.array(*[
        F.struct(F.lit(q).alias("quarter"), F.col(f"mismatched_{q}").alias("mismatched"),
                 F.col(f"stored_total_{q}").alias("stored_total"),
                 F.col(f"months_total_{q}").alias("months_total"))
        for q in range(1, len(layout.quarter_columns) + 1)]))
    return (per_year.select(layout.year, "rows", quarters.alias("q"))
            .select(layout.year, "q.quarter", "rows", "q.mismatched", "q.stored_total",
                    "q.months_total"))


def budget_exclusion(ledger: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per top-level account: rows, exact budget rows, rows without company, rows kept."""
    name = F.col(layout.company_name)
    return (ledger.groupBy(layout.account).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(name == F.lit(layout.budget_company), 1)).alias("budget_rows"),
        F.count(F.when(name.isNull(), 1)).alias("null_company_rows"))
        .withColumn("kept_rows", F.col("rows") - F.col("budget_rows") - F.col("null_company_rows")))


def label_variants(ledger: DataFrame, labels: Sequence[str] | None = None,
                   layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Account labels equal to a canonical label up to case and spacing, but not exactly."""
    labels = list(labels or [layout.sales_label, layout.cost_label])
    counts = ledger.groupBy(layout.account).agg(F.count(F.lit(1)).alias("rows"))
    norm = normalize_label(F.col(layout.account))
    canonical = F.coalesce(*[F.when(norm == normalize_label(F.lit(lab)), F.lit(lab)) for lab in labels])
    return (counts.select(F.col(layout.account).alias("nivel1_value"), canonical.alias("canonical"), "rows")
            .filter(F.col("canonical").isNotNull() & ~F.col("nivel1_value").isin(*labels)))


def fold_changes(raw: DataFrame, layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Distinct raw text values that the staging clean changes, per column, with row counts.

    One scan: each row contributes only its changed cells (rare), which are
    exploded and counted with partial aggregation before the shuffle.
    """
    text = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("raw_value"))
                      for c in text])
    changed = F.filter(cells, lambda x: x["raw_value"].isNotNull()
                       & ~clean_text(x["raw_value"], layout.null_tokens).eqNullSafe(x["raw_value"]))
    return (raw.select(F.explode(changed).alias("x"))
            .groupBy("x.column_name", "x.raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "raw_value",
                    clean_text(F.col("raw_value"), layout.null_tokens).alias("clean_value"), "rows"))
