"""Compression of vectors into a byte for each part of them.

Every part of a vector is replaced by the number of the nearest entry of that
part's codebook, which is fitted in rounds to all vectors. Vectors are taken in
whole steps, so distances, ties and averages are exact on any number of tasks.

The search for the nearest entry is memoised over a grid. A part falls into a
coarse cell; the first visit to a cell finds the entries that can be nearest to
some point of it, by the smallest and the largest distance from the cell's box to
each entry. Later visits compare those entries alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from ledgerspark.llm.common import stored

#: Largest component, in steps, for which squared distances of parts stay within 64 bits.
LARGEST = 2**28
#: Cells that a task remembers for one part; at that number it begins anew.
KEPT_CELLS = 1 << 15
TOGETHER = 2048  # parts compared at once


def steps(vector: Column, size: int = 1024) -> Column:
    """Each component in whole steps of ``1 / size``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * size))


class NearestEntry:
    """Finds the nearest entry of one codebook, ties to the lower number."""

    def __init__(self, entries: np.ndarray, cell: int):
        self.entries, self.cell = entries, cell
        self.number: dict[bytes, int] = {}
        self.open = np.zeros((0, len(entries)), bool)  # of each cell met, the entries that can be nearest

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell the entries that no other one beats all over its box."""
        least, most = np.zeros((2, len(cells), len(self.entries)), np.int64)
        for own, entry in zip(cells.T, self.entries.T):
            places, at = np.unique(own, return_inverse=True)
            low = places[:, None] * self.cell
            high = low + self.cell - 1
            least += (np.maximum(np.maximum(low - entry, entry - high), 0) ** 2)[at]
            most += (np.maximum(np.abs(low - entry), np.abs(high - entry)) ** 2)[at]
        return least <= most.min(axis=1, keepdims=True)

    def open_entries(self, parts: np.ndarray) -> np.ndarray:
        """For each part the entries that can be nearest, looked up by its cell."""
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(f"V{cells.strides[0]}").ravel().tolist()
        if len(self.number) + len(keys) > KEPT_CELLS:
            self.number, self.open = {}, self.open[:0]
        new = {key: k for k, key in enumerate(keys) if key not in self.number}
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.open = np.concatenate([self.open, self.candidates(cells[list(new.values())])])
        return self.open[[self.number[key] for key in keys]]

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each part's nearest entry, and the squared distance to it."""
        codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for first in range(0, len(parts), TOGETHER):
            block = parts[first:first + TOGETHER]
            row, entry = np.nonzero(self.open_entries(block))
            distance = ((block[row] - self.entries[entry]) ** 2).sum(axis=1)
            starts = np.searchsorted(row, np.arange(len(block)))
            least = np.minimum.reduceat(distance, starts)
            hits = np.flatnonzero(distance == least[row])
            codes[first:first + TOGETHER] = entry[hits[np.searchsorted(row[hits], np.arange(len(block)))]]
            errors[first:first + TOGETHER] = least
        return codes, errors


def nearest_entries(vectors: np.ndarray, finders: list[NearestEntry]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the numbers of its parts' nearest entries, and the squared distance over all parts."""
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"vectors with components beyond {LARGEST} steps can't be compressed")
    found = [finder.find(part) for finder, part in zip(finders, np.split(vectors, len(finders), axis=1))]
    return np.stack([codes for codes, _ in found], axis=1), sum(errors for _, errors in found)


def _vectors(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _finders(codebooks: np.ndarray, cell: int) -> list[NearestEntry]:
    return [NearestEntry(entries, cell) for entries in codebooks]


def refine(vectors: DataFrame, codebooks: np.ndarray, cell: int) -> np.ndarray:
    """Every entry replaced by the average, rounded down, of the parts nearest to it; unused ones stay.

    Tasks send a sum for each entry they use, so what reaches the driver has
    the size of the codebooks.
    """
    width = codebooks.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = _finders(codebooks, cell)
        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)  # with the number of parts behind
        for batch in batches:
            points = _vectors(batch.column(0))
            codes, _ = nearest_entries(points, finders)
            for total, own, part in zip(sums, codes.T, np.split(points, len(finders), axis=1)):
                np.add.at(total, own, np.c_[part, np.ones(len(part), np.int64)])
        used = np.argwhere(sums[:, :, width] > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0], pa.int32()), pa.array(used[:, 1], pa.int32()), pa.array(list(sums[tuple(used.T)]), pa.list_(pa.int64()))],
            names=["part", "entry", "sums"])

    own = vectors.mapInArrow(run, "part int, entry int, sums array<long>")
    totals = own.select("part", "entry", F.posexplode("sums").alias("at", "x")).groupBy("part", "entry", "at").agg(F.sum("x").alias("x"))
    sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
    found = totals.toPandas()
    sums[found["part"], found["entry"], found["at"]] = found["x"]
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(1, counts), codebooks)


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, cell: int = 32,
        id_col: str = "vec_id", vector_col: str = "vector") -> np.ndarray:
    """Codebooks of all vectors, as an array by part, entry and position within the part.

    They begin as the parts of the vectors with the smallest ids; a table with
    fewer than ``entries`` vectors has as many entries as vectors. Vectors hold
    whole steps and all have the same length, which ``parts`` divides. ``cell`` is
    the width of the grid's cells in steps and changes no result.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's number must fit into a byte")
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).collect()
    size = len(first[0][0]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    codebooks = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, size // parts).transpose(1, 0, 2).copy()
    if first:
        points = stored(vectors.select(vector_col), "vector-steps")
        for _ in range(rounds):
            codebooks = refine(points, codebooks, cell)
    return codebooks


def compress(vectors: DataFrame, codebooks: np.ndarray, cell: int = 32, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``code`` and ``error`` in place of ``vector_col``.

    ``code`` holds the numbers of the parts' nearest entries, a byte each, and
    ``error`` the squared distance to them in steps. Columns of these names are
    replaced. Repeated rows stay.
    """
    own = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = vectors.select(vector_col, *(F.col(f"`{c}`") for c in own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = _finders(codebooks, cell)
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(_vectors(batch.column(0)), finders)
                packed = pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], packed, pa.array(errors)], names=[*own, "code", "error"])

    return rows.mapInArrow(run, StructType(rows.schema.fields[1:]).add("code", BinaryType()).add("error", LongType()))


def restore(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors that codes, a row each, stand for."""
    return np.concatenate([entries[own] for entries, own in zip(codebooks, codes.T)], axis=1)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
