"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

Terms are words and word beginnings. All terms of the examples are in an
inverted index over blocks of like examples. The largest weights in a block
bound the cosines of its examples, so blocks that can't hold one of the nearest
are passed over, and the neighbours found are the exact nearest ones. Terms that
toxic examples use more often than clean ones weigh more. Neighbours vote with
their similarity, and the votes are calibrated on the examples themselves, each
left out of its own vote.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType, StructType

from ledgerspark.llm.common import SLICE_BYTES, sample_per_label, slices, stored

#: Word beginnings of these lengths are terms besides whole words.
PREFIXES = (4, 5, 6)
BLOCK = 64  # examples whose cosines have one bound
#: Share of the examples from which a term is common: its weights are held for every example.
COMMON = 0.07
DIRECTIONS = 256  # most frequent terms, by which like examples are put together
TOGETHER = 128  # texts compared at once
#: Extra weight of a term that toxic examples have more often, by as much as chance reaches.
EMPHASIS = 3.0
SHARPNESS = 3  # power of the cosine with which a neighbour votes
LEAN = 0.001  # vote of the share among all
_RUNS = re.compile(r"\w+")
_MARKS = string.punctuation.replace("_", "")  # that no run holds


def terms(word: str) -> list[str]:
    """The terms of a lower-case word: itself, and its beginnings marked with ``*``; each once."""
    runs = [word] if word.isalnum() else _RUNS.findall(word)
    found = []
    for run in runs:
        found.append(run)
        for n in PREFIXES:
            if len(run) < n:
                break
            found.append(run[:n] + "*")
    return found if len(runs) < 2 else sorted(set(found))


@dataclass
class Counts:
    """Terms of several texts: text ``k`` has ``hashes[terms[starts[k]:starts[k + 1]]]``, in ascending order."""

    starts: np.ndarray
    hashes: np.ndarray  # of all terms, each once, ascending
    terms: np.ndarray
    times: np.ndarray


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, as many as its size, one span after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def hashed(names: list[str]) -> np.ndarray:
    """64-bit hashes of terms, by which all tasks know them."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names)).view(np.int64)


def _terms_of_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word's terms, and their hashes one word after the other.

    Most words are one run of letters between marks. Their beginnings are cut
    together, and each is hashed once.
    """
    names = words.to_numpy(zero_copy_only=False)
    bare = [w.strip(_MARKS) for w in names]
    plain = np.fromiter(map(str.isalnum, bare), bool, len(bare))
    single, others = np.flatnonzero(plain), np.flatnonzero(~plain)
    found = [terms(names[w]) for w in others]
    owners = [np.repeat(others, np.fromiter(map(len, found), np.int64, len(found)))]
    hashes = [hashed(list(itertools.chain.from_iterable(found)))]
    runs = pa.array(bare, pa.string()).take(pa.array(single))
    length = pc.utf8_length(runs).to_numpy()
    for n in (None, *PREFIXES):
        at = np.flatnonzero(length >= (n or 0))
        cut = (pc.utf8_slice_codeunits(runs.take(pa.array(at)), 0, n) if n else runs).dictionary_encode()
        owners.append(single[at])
        hashes.append(hashed([c + "*" if n else c for c in cut.dictionary.to_numpy(zero_copy_only=False)])[cut.indices.to_numpy()])
    owner = np.concatenate(owners)
    return np.bincount(owner, minlength=len(names)), np.concatenate(hashes)[np.argsort(owner, kind="stable")]


def count_terms(texts: pa.Array) -> Counts:
    """How often each text has each term."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    sizes, found = _terms_of_words(words.dictionary)
    hashes, number = np.unique(found, return_inverse=True)
    codes = words.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    at = number[_spans((np.cumsum(sizes) - sizes)[codes], sizes[codes])]
    pairs, times = np.unique(np.repeat(text << 32, sizes[codes]) | at, return_counts=True)
    return Counts(np.searchsorted(pairs, np.arange(len(texts) + 1) << 32), hashes, pairs & 0xFFFFFFFF, times)


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        counts = count_terms(batch.column("text"))
        lists = (pa.ListArray.from_arrays(pa.array(counts.starts, pa.int32()), pa.array(values, kind))
                 for values, kind in ((counts.hashes[counts.terms], pa.int64()), (counts.times, pa.int32())))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], names=["id", "label", "terms", "times"])


def distinct_texts(hashes: np.ndarray, examples: list[np.ndarray]) -> list[int]:
    """The examples but for near copies of earlier ones, which would count their chance words again.

    Two examples are near copies if they agree in three of four minimal term hashes.
    """
    hashes = (hashes & 0xFFFFFFFF).astype(np.uint32)
    seen, kept = set(), []
    for e, own in enumerate(examples):
        least = [int((hashes[own] ^ np.uint32(seed)).min(initial=2**32 - 1)) for seed in (0, 0x55555555, 0xB5297A4D, 0xE8A1D2C3)]
        keys = {(k, *least[:k], *least[k + 1:]) for k in range(4)}
        if not keys & seen:
            kept.append(e)
        seen |= keys
    return kept


def emphasis(size: int, examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more than its rarity each of ``size`` terms weighs: 1, and more if toxic examples have it more often.

    What is added is the likelihood ratio of the numbers of texts, in units of
    what chance reaches among so many terms.
    """
    with_term = [np.bincount(np.concatenate([np.zeros(0, np.int64), *(own for own, x in zip(examples, labels) if x == label)]),
                             minlength=size).astype(float) for label in (1, 0)]
    counts = [max(1, int((labels == label).sum())) for label in (1, 0)]
    joint, gain = sum(with_term) / sum(counts), np.zeros(size)
    for x, n in zip(with_term, counts):
        for part, share in ((x, joint), (n - x, 1 - joint)):
            gain += 2 * part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, n * share, 1))
    more = with_term[0] / counts[0] > with_term[1] / counts[1]
    return 1 + EMPHASIS * np.where(more, gain / (2 * math.log(size + 1) + 4), 0)


def like_together(table: np.ndarray) -> np.ndarray:
    """An order of the table's columns with like ones in the same block: they are halved along their main direction."""
    parts, order = [np.arange(table.shape[1])], [np.zeros(0, np.int64)]
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK:
            order.append(part)
            continue
        own = table[:, part] - table[:, part].mean(axis=1, keepdims=True)
        along = np.cos(np.arange(len(part)))
        for _ in range(8):
            along = own.T @ (own @ along)
            along /= max(1e-30, np.linalg.norm(along))
        part, half = part[np.argsort(along, kind="stable")], (len(part) // BLOCK + 1) // 2 * BLOCK
        parts += [part[half:], part[:half]]
    return np.concatenate(order)


@dataclass
class Examples:
    """Labelled examples in blocks of like ones, indexed by all of their terms, with the calibration of their votes."""

    ids: pa.Array
    id_type: DataType
    labels: np.ndarray
    rank: np.ndarray  # of each example in the order of ids
    lengths: np.ndarray  # of the examples' vectors
    terms: np.ndarray  # hashes, ascending
    weights: np.ndarray  # of each term
    starts: np.ndarray  # of each term among the two below
    where: np.ndarray  # examples with the term
    times: np.ndarray  # and how often they have it
    share: float = 0.0  # toxic share of all labelled rows
    slope: float = 1.0
    shift: float = 0.0

    @functools.cached_property
    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """What each task works out from the numbers it is sent.

        The weight at each place of the index; each term's row among the common
        terms, or -1; their weights by block, row and example; and the largest of
        each block and row.
        """
        sizes = np.diff(self.starts)
        values = (1 + np.log(self.times, dtype=float)) * np.repeat(self.weights, sizes) / self.lengths[self.where]
        often = np.flatnonzero(sizes > COMMON * len(self.labels))
        row, table = np.full(len(sizes), -1), np.zeros((-(-len(self.labels) // BLOCK), len(often), BLOCK))
        row[often] = np.arange(len(often))
        at = _spans(self.starts[often], sizes[often])
        table[self.where[at] // BLOCK, np.repeat(np.arange(len(often)), sizes[often]), self.where[at] % BLOCK] = values[at]
        return values, row, table, table.max(axis=2)

    def nearest(self, texts: Counts, k: int, own: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` most similar examples and their cosines, ties to the smaller id.

        All terms of a text together have unit length; those that no example has
        are as rare as those of one example. ``own`` names the example that each
        text is; those with its id are left out.
        """
        if not len(self.terms):
            yield from ((np.zeros(0, np.int64), np.zeros(0)) for _ in texts.starts[1:])
            return
        values, row, table, largest = self.blocks
        k = min(k, len(table) * BLOCK)
        index = np.minimum(np.searchsorted(self.terms, texts.hashes), len(self.terms) - 1)
        known = self.terms[index] == texts.hashes
        weight, row = np.where(known, self.weights[index], math.log(1 + len(self.labels))), np.where(known, row[index], -1)
        start, size = self.starts[index], np.where(known & (row < 0), self.starts[index + 1] - self.starts[index], 0)
        # Written over for each text and group, because fresh memory costs more than the sums.
        most = max((int(size[texts.terms[a:b]].sum()) for a, b in itertools.pairwise(texts.starts)), default=0)
        counting, where, places, parts = (np.arange(most), np.empty(most, self.where.dtype), np.empty(most, np.int64), np.empty(most))
        room, spare = np.empty((2, min(TOGETHER, len(texts.starts) - 1), len(table), BLOCK))
        if own is not None:
            same = pc.index_in(self.ids, self.ids).to_numpy()
        for first in range(0, len(texts.starts) - 1, TOGETHER):
            group = range(first, min(first + TOGETHER, len(texts.starts) - 1))
            often, cosines = np.zeros((len(group), largest.shape[1])), room[:len(group)]
            flat, ranked = (x[:len(group)].reshape(len(group), -1) for x in (room, spare))
            for n, text in enumerate(group):
                span = slice(texts.starts[text], texts.starts[text + 1])
                at, weights = texts.terms[span], (1 + np.log(texts.times[span], dtype=float)) * weight[texts.terms[span]]
                weights /= max(1e-12, math.sqrt((weights ** 2).sum()))
                rows = row[at]
                often[n, rows[rows >= 0]] = weights[rows >= 0]
                at, weights = at[rows < 0], weights[rows < 0]
                sizes = size[at]
                total = sizes.sum()
                here = np.repeat(start[at] - (np.cumsum(sizes) - sizes), sizes)
                here += counting[:total]
                np.take(values, here, out=parts[:total], mode="clip")
                parts[:total] *= np.repeat(weights, sizes)
                places[:total] = np.take(self.where, here, out=where[:total], mode="clip")
                flat[n] = np.bincount(places[:total], parts[:total], flat.shape[1])
                if own is not None:
                    flat[n, :len(same)][same == own[text]] = -np.inf
            # So far, cosines are of the rare terms alone: the common ones can only add to them.
            bounds = cosines.max(axis=2) + often @ largest.T
            lead = -(-k // BLOCK)
            now = bounds >= np.partition(bounds, -lead, axis=1)[:, -lead, None]
            self._add_common(cosines, often, now)
            ranked[:] = flat
            ranked.partition(-k, axis=1)
            least = ranked[:, -k, None] - 1e-8
            self._add_common(cosines, often, ~now & (bounds >= least))
            ranked[:] = flat
            ranked.partition(-k, axis=1)
            least = ranked[:, -k] - 1e-8
            for found, enough in zip(flat, least):
                best = np.flatnonzero((found > 0) & (found >= enough))
                best = best[np.lexsort([self.rank[best], -np.round(found[best], 9)])[:k]]
                yield best, found[best]

    def _add_common(self, cosines: np.ndarray, often: np.ndarray, chosen: np.ndarray) -> None:
        """Complete the cosines of the chosen texts and blocks."""
        table, own = self.blocks[2], np.empty_like(often)
        for block in np.flatnonzero(chosen.any(axis=0)):
            texts = np.flatnonzero(chosen[:, block])
            cosines[texts, block] += np.take(often, texts, axis=0, out=own[:len(texts)], mode="clip") @ table[block]

    def vote(self, best: np.ndarray, cosines: np.ndarray) -> float:
        """Toxic share of the neighbours; the nearer count far more, so that a copy of an example outvotes the others."""
        votes = cosines ** SHARPNESS
        # A text with only distant neighbours leans towards the share among all.
        return float((votes @ self.labels[best] + LEAN * self.share) / (votes.sum() + LEAN))

    def score(self, vote: float) -> float:
        odds = math.log((vote + 0.01) / (1.01 - vote))
        return 1 / (1 + math.exp(-(self.slope * odds + self.shift)))


def _calibrate(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from the log-odds of votes to labels, by Newton's method."""
    odds = np.stack([np.log((votes + 0.01) / (1.01 - votes)), np.ones(len(votes))], axis=1)
    fit, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(odds @ fit, -30, 30)))
        slope = odds.T @ (weights * (p - labels)) + 0.1 * (fit - prior)
        curve = (odds * (weights * p * (1 - p))[:, None]).T @ odds + 0.1 * np.eye(2)
        fit = fit - np.linalg.solve(curve, slope)
    return max(0.1, float(fit[0])), float(fit[1])


def train(labelled: DataFrame, rows_per_label: int = 3000, neighbours: int = 15, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic", texts: DataFrame | None = None) -> Examples:
    """Index at most ``rows_per_label`` examples of label 0 and of label 1, from rows of id, text and label.

    Votes are calibrated to the share of toxic rows among all labelled ones.
    With ``texts`` (id and text), ``labelled`` needs no text: examples are
    chosen first, so that no other text is moved.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
                           *([] if texts is not None else [F.col(text_col).alias("text")])).where("label in (0, 1) and id is not null")
    total = dict(rows.groupBy("label").count().collect())
    sample = sample_per_label(rows, "label", "id", rows_per_label)
    if texts is not None:  # at most 2 * rows_per_label rows are broadcast
        sample = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
    sample = sample.select("id", "label", "text")
    kinds = StructType([sample.schema["id"], sample.schema["label"]]).add("terms", ArrayType(LongType())).add("times", ArrayType(IntegerType()))
    counted = stored(sample.mapInArrow(_count_examples, kinds), "toxicity-examples")
    index = index_examples(counted.orderBy("id").toArrow(), counted.schema["id"].dataType)
    index.share = total.get(1, 0) / max(1, sum(total.values()))
    if len(set(index.labels)) == 2:
        votes = _own_votes(counted, index, neighbours)
        each = np.array([total[x] / (votes[:, 0] == x).sum() for x in (0, 1)])[votes[:, 0].astype(int)]
        index.slope, index.shift = _calibrate(votes[:, 1], votes[:, 0], each / each.mean())
    return index


def index_examples(table: pa.Table, id_type: DataType) -> Examples:
    """Index rows of id, label, hashed terms and their times, which are in the order of ids."""
    column = lambda name: np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in table[name].chunks)])
    ids, labels = table["id"].combine_chunks(), table["label"].to_numpy().astype(float)
    sizes, hashes, times = pc.list_value_length(table["terms"]).to_numpy(), column("terms"), column("times")
    times = times.astype(np.min_scalar_type(times.max(initial=0)))
    del table  # half of the driver's memory for the examples
    names = np.unique(hashes)
    at = np.searchsorted(names, hashes).astype(np.int32)
    del hashes

    examples = np.split(at, np.cumsum(sizes)[:-1])[:len(labels)]
    apart = distinct_texts(names, examples)
    used = np.bincount(at, minlength=len(names))
    weights = np.log(1 + len(labels) / np.maximum(1, used)) * emphasis(len(names), [examples[e] for e in apart], labels[apart])
    lengths, common = np.zeros(len(labels)), np.argsort(-used, kind="stable")[:DIRECTIONS]
    row, table = np.full(len(names), -1), np.zeros((len(common), len(labels)))
    row[common] = np.arange(len(common))
    ends = np.cumsum(sizes)
    for e, own in enumerate(examples):
        values = (1 + np.log(times[ends[e] - sizes[e]:ends[e]], dtype=float)) * weights[own]
        lengths[e] = max(1e-12, math.sqrt((values ** 2).sum()))
        table[row[own[row[own] >= 0]], e] = values[row[own] >= 0] / lengths[e]

    order = like_together(table)
    place = np.empty(len(order), np.min_scalar_type(len(order)))
    place[order] = np.arange(len(order))
    by_term = np.argsort(at, kind="stable")
    return Examples(ids.take(pa.array(order)), id_type, labels[order], order, lengths[order], names, weights,
                    np.r_[0, np.cumsum(used)], np.repeat(place, sizes)[by_term], times[by_term])


def _own_votes(counted: DataFrame, index: Examples, neighbours: int) -> np.ndarray:
    """Label and vote of each example by the others, a row for each, in ascending order."""
    shared = counted.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, examples = batch.column("terms"), shared.value
            hashes, number = np.unique(lists.flatten().to_numpy(), return_inverse=True)
            counts = Counts(lists.offsets.to_numpy() - lists.offsets[0].as_py(), hashes, number, batch.column("times").flatten().to_numpy())
            own = pc.index_in(batch.column("id"), examples.ids).to_numpy()
            votes = [examples.vote(*found) for found in examples.nearest(counts, neighbours, own)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(votes, pa.float64())], names=["label", "vote"])

    votes = counted.mapInArrow(run, "label int, vote double").toArrow()
    shared.destroy()
    # Rounded, because the last digits depend on which texts are compared together.
    rows = np.stack([votes["label"].to_numpy().astype(float), np.round(votes["vote"].to_numpy(), 10)], axis=1)
    return rows[np.lexsort([rows[:, 1], rows[:, 0]])]


def score(docs: DataFrame, examples: Examples, neighbours: int = 15, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence``, the nearest examples and their cosines, added.

    Null and empty texts, and texts without any indexed term, get the score of
    the toxic share among all labelled rows. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(examples)  # its size follows rows_per_label, not the input
    own = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("score", "evidence")))
    evidence = ArrayType(StructType().add("example", examples.id_type).add("cosine", DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in slices(batches, text_col, SLICE_BYTES):
            found = list(index.nearest(count_terms(batch.column(text_col)), neighbours))
            scores = [index.score(index.vote(*one)) for one in found]
            best, cosines = (np.concatenate(part) for part in zip(*found))
            pairs = pa.StructArray.from_arrays([index.ids.take(pa.array(best)), pa.array(cosines)], names=["example", "cosine"])
            ends = np.cumsum([0, *(len(best) for best, _ in found)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)],
                names=[*batch.schema.names, "score", "evidence"])

    return own.mapInArrow(run, StructType([*own.schema]).add("score", DoubleType()).add("evidence", evidence))
