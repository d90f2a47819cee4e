"""Restatement: rows of a re-issued export replace earlier rows with the same natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from ledgerspark.layout import DEFAULT_LAYOUT, LedgerLayout


def latest_by_key(rows: DataFrame, key: Sequence[str] | None = None,
                  version: Sequence[str] = ("modification_time", "path"),
                  layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Keep, for each natural key, the rows of the newest version holding it.

    The newest version is the greatest ``(modification_time, path)``; all of
    its rows for the key stay, repeats included, and keys found only in older
    files stay too. The winners are found with an aggregate (partial
    aggregation collapses a hot key before the shuffle) and joined back
    null-safely; the join is an equi-join on the key, so adaptive execution
    can split a skewed key's partition instead of sending it to one task.
    """
    key = list(key or layout.natural_key)
    version = list(version)
    ver = F.struct(*[F.col(v) for v in version])
    winners = (rows.groupBy(*key).agg(F.max(ver).alias("_winner"))
               .select(*[F.col(k).alias(f"_k_{k}") for k in key], "_winner"))
    on = [rows[k].eqNullSafe(winners[f"_k_{k}"]) for k in key]
    joined = rows.join(winners, on, "inner")
    return (joined.filter(F.struct(*[rows[v] for v in version]) == F.col("_winner"))
            .select(*[rows[c] for c in rows.columns]))


def restatement_changes(rows: DataFrame, key: Sequence[str] | None = None,
                        layout: LedgerLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Monthly amounts a re-issued export changed, per natural key.

    For every key held by two or more files: the latest and the previous
    file (by ``(modification_time, path)``), and one row per month whose
    amount (the key's rows in that file summed; null when all are null)
    differs between them. Amounts are summed as decimals, so the order of rows
    makes no difference. Everything is aggregated to one row per key and
    file before any join, so a key repeated across a third of the ledger
    costs one row per file.
    """
    key = list(key or layout.natural_key)
    ver = F.struct(F.col("modification_time"), F.col("path"))
    months = list(zip(layout.month_columns, layout.month_names))
    per_file = (rows.groupBy(*key, "modification_time", "path")
                .agg(*[F.sum(F.col(c).cast("decimal(28,6)")).cast("double").alias(n) for c, n in months])
                .withColumn("_v", ver))
    latest = per_file.groupBy(*key).agg(F.max("_v").alias("_latest"), F.count(F.lit(1)).alias("_files"))
    latest = latest.filter(F.col("_files") >= 2)
    lk = latest.select(*[F.col(k).alias(f"_k_{k}") for k in key], "_latest")
    on = [per_file[k].eqNullSafe(lk[f"_k_{k}"]) for k in key]
    tagged = per_file.join(lk, on, "inner")
    older = tagged.filter(F.col("_v") < F.col("_latest"))
    previous = older.groupBy(*key).agg(F.max("_v").alias("_previous"))
    new = tagged.filter(F.col("_v") == F.col("_latest")).select(*key, "_latest", *[n for _, n in months])
    old = per_file.select(*[F.col(k).alias(f"_o_{k}") for k in key], F.col("_v").alias("_ov"),
                          *[F.col(n).alias(f"_o_{n}") for _, n in months])
    prev_keys = previous.select(*[F.col(k).alias(f"_p_{k}") for k in key], "_previous")
    new = new.join(prev_keys, [new[k].eqNullSafe(prev_keys[f"_p_{k}"]) for k in key], "inner")
    both = new.join(old, [new[k].eqNullSafe(old[f"_o_{k}"]) for k in key] + [F.col("_ov") == F.col("_previous")],
                    "inner")
    cells = F.explode(F.array(*[
        F.struct(F.lit(n).alias("MES"), F.col(f"_o_{n}").alias("previous_amount"), F.col(n).alias("latest_amount"))
        for _, n in months]))
    out = both.select(*[new[k] for k in key], F.col("_previous.path").alias("previous_path"),
                      F.col("_latest.path").alias("latest_path"), cells.alias("c"))
    out = out.select(*key, "previous_path", "latest_path", "c.MES", "c.previous_amount", "c.latest_amount")
    return out.filter(~F.col("previous_amount").eqNullSafe(F.col("latest_amount")))
