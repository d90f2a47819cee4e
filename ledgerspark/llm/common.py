"""Steps that several corpus operators share."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ledgerspark.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that a task works on at once: its arrays take many times that, and executors run several tasks.
SLICE_BYTES = 4 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back.

    Cuts the lineage: what follows reads the table, also after executors are lost.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def sample_per_label(rows: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each non-null label, those whose key hashes lowest.

    Labels are classes of a classifier, so their counts fit on the driver. The
    counts give each label a hash range that holds about twice ``most`` rows,
    and only those rows are ranked.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    order, cut = F.xxhash64(F.col(key)), F.lit(None).cast("long")
    for value, n in counts.items():
        top = min(2**63 - 1, int(2**64 * min(1.0, (2 * most + 20) / n)) - 2**63)
        cut = F.when(F.col(label) == value, F.lit(top)).otherwise(cut)
    ranked = F.row_number().over(Window.partitionBy(label).orderBy("_order", key))
    return (rows.withColumn("_order", order).where(F.col("_order") <= cut)
            .withColumn("_rank", ranked).where(F.col("_rank") <= most).drop("_order", "_rank"))


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is complete: not null or empty, only finite components, and as many as most vectors have."""
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # NaN is larger than infinity in Spark
    whole = rows.where((F.size(vector_col) > 0) & F.forall(vector_col, finite))
    usual = whole.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.where(F.size(vector_col) == (usual["n"] if usual else 0))


def release_free_memory() -> None:
    """Give the system back what Arrow and the C library hold free in this process."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # other C libraries than glibc have none
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of at most ``most`` bytes of text; a longer text comes alone.

    After each batch, free memory goes back to the system: workers live on for
    later tasks, and would else keep the most that any earlier one took.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
        release_free_memory()
