"""Language identification by multilingual mixture inference.

A document is a mixture of languages, each a model of letter n-grams. The
n-grams of a word give its likelihood in each language, and expectation
maximisation turns those into the share of words that each language wrote. The
set of languages starts with the best single one and grows while a further
language raises the likelihood by more than its penalty.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from ledgerspark.llm.common import sample_per_label, slices

#: Trigrams are hashed to so many features.
FEATURES = 1 << 16
UNKNOWN = "und"
_SPACE = re.compile(r"\s")


@functools.cache
def _kinds() -> np.ndarray:
    """For every code point 2 if it is a letter, 1 if it is a mark, which may stand on a letter, and else 0."""
    return np.fromiter(({"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)), np.uint8, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all letters in turn, where among them each word starts, and the text that each word is in."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    at = np.flatnonzero(kinds)
    if len(at):  # marks without any letter, such as those that follow a symbol, are no word
        starts = np.flatnonzero(np.diff(at, prepend=-1) > 1)
        bare = np.maximum.reduceat(kinds[at], starts) < 2
        at = at[~np.repeat(bare, np.diff(np.r_[starts, len(at)]))] if bare.any() else at
    letters = np.zeros_like(codes)
    letters[at] = codes[at]
    mixed = (letters[at - 1] * np.uint32(0x9E3779B1) ^ letters[at] * np.uint32(0x85EBCA77)) * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ letters[at + 1]) * np.uint32(0x27D4EB2F)
    starts = np.flatnonzero(np.diff(at, prepend=-1) > 1) if len(at) else at
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return mixed >> np.uint32(16), starts, np.searchsorted(ends, at[starts] - 1, side="right")


def pieces(text: str, most: int = 1 << 19) -> Iterator[str]:
    """``text`` cut before white space into pieces of ``most`` characters or little more, which hold the same words."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + most)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


@dataclass
class Model:
    """Log-likelihood of each feature (rows) in each language (columns)."""

    languages: list[str]
    log_likelihood: np.ndarray


def train(labelled: DataFrame, rows_per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> Model:
    """Fit a model on at most ``rows_per_language`` texts of each language, counted whole."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = sample_per_label(rows.where("text is not null"), "lang", "id", rows_per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                counts = sum(np.bincount(trigrams([piece])[0], minlength=FEATURES)
                             for text in own["text"] for piece in pieces(text or " "))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "feature": used, "n": counts[used]})

    counts = (rows.select("lang", "text").mapInPandas(count, "lang string, feature int, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((FEATURES, len(languages)), 0.1)
    table[counts["feature"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def word_scores(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-likelihood of every word in each language, and the text that it is in."""
    features, starts, text = trigrams(texts)
    return np.add.reduceat(table[features], starts, axis=0) if len(starts) else table[:0], text


def infer(words: np.ndarray) -> np.ndarray:
    """The share of each language (columns) in a text, from the log-likelihoods of its words (rows)."""
    n, languages = words.shape
    total, shares = words.sum(axis=0), np.zeros(languages)
    chosen = [int(np.argmax(total))]
    shares[chosen] = 1
    likely = np.exp(np.clip(words - words[:, chosen], -60, 60))  # against the best single language
    mixture, penalty = likely[:, chosen[0]], 0.5 * np.log(n) + 3
    gained = 0.0
    while len(chosen) < languages:
        slope = (likely / mixture[:, None]).mean(axis=0) - 1
        slope[chosen] = -1
        added = int(np.argmax(slope))
        if n * slope[added] <= penalty:  # the log-likelihood is concave: it can't gain more than this
            break
        tried = [*chosen, added]
        part, own = likely[:, tried], np.append(shares[chosen] * 0.9, 0.1)
        for _ in range(50):
            joint = part * own
            new = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
            done, own = np.abs(new - own).max() < 1e-3, new
            if done:
                break
        mixed = part @ own
        gain = float(np.log(mixed).sum())
        if gain - gained <= penalty:
            break
        chosen, gained, mixture = tried, gain, mixed
        shares[chosen] = own
    return shares


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the share of that language) and ``lang_shares`` (all found) added.

    ``lang_pred`` is ``und`` with score 0 if a text is null or has no letter.
    Ties go to the language that sorts first. Columns of these names are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                 "lang_shares": F.lit(None).cast("map<string,double>")})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES numbers for each language
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_shares")]
    schema = docs.select(*(F.col(f"`{c}`") for c in own)).schema
    schema = (schema.add("lang_pred", StringType()).add("score", DoubleType())
              .add("lang_shares", MapType(StringType(), DoubleType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value.languages, shared.value.log_likelihood
        for batch in slices(batches, text_col, max(1 << 16, (8 << 20) // len(names))):
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            scored = [word_scores([piece], table) for piece in pieces(texts[0])] if len(texts) == 1 else [word_scores(texts, table)]
            found = np.zeros((batch.num_rows, len(names)))
            if any(len(text) for _, text in scored):
                words, text = (np.concatenate(part) for part in zip(*scored))
                cuts = np.flatnonzero(np.diff(text, prepend=-1))
                for first, last in zip(cuts, [*cuts[1:], len(text)]):
                    found[text[first]] = infer(words[first:last])
            best = found.argmax(axis=1)
            known = found.any(axis=1)
            shares = [[(names[k], float(row[k])) for k in np.flatnonzero(row)] for row in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                 pa.array(np.clip(found.max(axis=1), 0, 1)), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                names=[*batch.schema.names, "lang_pred", "score", "lang_shares"])

    return docs.select(*(F.col(f"`{c}`") for c in own)).mapInArrow(run, schema)
