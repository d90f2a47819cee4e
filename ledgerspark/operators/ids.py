"""Dense, ordered row ids without a single-partition window.

The rows are range-partitioned and sorted by the id order, then checkpointed
so that the partition boundaries (sampled, hence not repeatable) are fixed.
Each row's id is the start, plus the row count of all earlier partitions,
plus its position inside its own partition. Only the per-partition counts
(one number per partition) are combined in one place, on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from ledgerspark.session import checkpoint_dir


def dense_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column = 1,
              id_col: str = "id") -> tuple[DataFrame, int]:
    """``df`` with ``id_col`` running ``start, start+1, ...`` in ``order``, and the row count.

    ``order`` must be a total order of the rows for the ids to be
    repeatable; ties get consecutive ids in an unspecified order. The
    per-partition row counts (one number per partition, so bounded by the
    partition count, not the data) are the only values brought to the driver.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    order = list(order)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["_n"]) for r in fixed.groupBy(F.spark_partition_id().alias("_pid"))
                    .agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, before = [], 0
    for pid, n in counts:
        offsets.append((pid, before))
        before += n
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _before bigint")
    located = fixed.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_mono"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    within = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = located.join(F.broadcast(table), "_pid")
    ided = out.select(*[F.col(f"`{c}`") for c in df.columns],
                      (start_col + F.col("_before") + within).cast("bigint").alias(id_col))
    return ided, before


def with_dense_ids(df: DataFrame, order: Sequence[Column | str], start: int | Column = 1,
                   id_col: str = "id") -> DataFrame:
    """``df`` with dense ids in ``order``; see ``dense_ids``."""
    return dense_ids(df, order, start, id_col)[0]
