"""Packing of documents into training sequences by power-of-two decomposition.

A document of ``n`` tokens is cut into full sequences of ``longest`` tokens
and then into one piece for each binary digit of the rest, longest first. Each
piece is a sequence of its own whose length is a power of two, so no sequence
crosses documents and none is padded. Sequences of equal length form a bucket,
from which a training job draws its batches.
"""

from __future__ import annotations

import base64
import functools
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from ledgerspark.llm.common import SLICE_BYTES, slices

#: Pre-tokenisation pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary(NamedTuple):
    """A byte-level vocabulary: its rank file, its tokenizer file, and the tokens added to it."""

    ranks: bytes
    tokenizer: str
    added: tuple[str, ...]


@functools.cache
def _tokenizer(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_str(tokenizer)


@functools.cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer, and the number of bytes of each token id."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def encode(texts: pa.Array, vocabulary: Vocabulary, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``end``, and the offset of each text among them.

    A token never spans the place before a single space, so a text's ids are
    those of its space-separated parts in turn, and each distinct part is
    encoded once. A text with doubled or closing spaces is encoded whole, and
    so is one that holds an added token, which has an id of its own.
    """
    encoding, sizes = _encoding(vocabulary.ranks)
    texts = pc.fill_null(texts, "")
    added = np.zeros(len(texts), bool)
    for token in vocabulary.added:
        added |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
    whole = added | pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " ")).to_numpy(zero_copy_only=False)
    parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    flat, ends = parts.flatten().dictionary_encode(), parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()
    distinct = flat.dictionary

    # An empty part only ever comes first in a text; "x" stands in for it here.
    ids = np.array(encoding.encode_ordinary("".join(" " + (part or "x") for part in distinct.to_pylist())), np.uint32)
    spans = np.maximum(pc.binary_length(distinct).to_numpy(), 1) + 1
    cuts = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(spans), side="right")
    # The first part of a text has no space before it, so it is encoded by itself.
    firsts = np.r_[0, ends[:-1]]
    own = [_tokenizer(vocabulary.tokenizer).encode(t, add_special_tokens=False).ids if special
           else encoding.encode_ordinary(t if alone else distinct[c].as_py())
           for t, alone, special, c in zip(pc.if_else(pa.array(whole), texts, None).to_pylist(), whole, added,
                                           flat.indices.to_numpy()[firsts])]
    counts = np.r_[np.diff(cuts, prepend=0), [len(x) for x in own], 1]
    pool = np.concatenate([ids, *(np.array(x, np.uint32) for x in own), np.array([end], np.uint32)])

    codes = flat.indices.to_numpy().astype(np.int64)
    codes[firsts] = len(distinct) + np.arange(len(own))
    codes = np.insert(codes, ends, len(counts) - 1)
    taken = counts[codes]
    after = np.cumsum(taken)
    starts = (np.cumsum(counts) - counts)[codes] - (after - taken)
    places = np.repeat(starts, taken)
    places += np.arange(after[-1])
    return pool[places], np.r_[0, after[ends + np.arange(len(ends))]]


def lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def read_ranks(path: str) -> Vocabulary:
    """A vocabulary file of lines ``base64(token) rank`` and the tokenizer's JSON file of the same name beside it.

    Both are read on the driver and shipped with the tasks.
    """
    with open(path, "rb") as file:
        ranks = file.read()
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as file:
        tokenizer = file.read()
    return Vocabulary(ranks, tokenizer, tuple(t["content"] for t in json.loads(tokenizer)["added_tokens"]))


def pack(docs: DataFrame, ranks: Vocabulary, longest: int = 2048, end: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``id_col, start, length, doc_tokens, ids, sequence_id, offset``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers;
    ``start`` counts the document's tokens before the piece. A null text is
    empty and gives the closing id alone. Repeated rows are packed each for
    itself. Runs where the rows are, without a shuffle.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    id_type = docs.schema[id_col].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary files: fixed size

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = encode(batch.column("text"), shared.value, end)
            rows, starts, sizes, pieces = [], [], [], []
            for row, (first, last) in enumerate(zip(at[:-1], at[1:])):
                start = 0
                for n in lengths(int(last - first), longest):
                    rows.append(row)
                    starts.append(start)
                    sizes.append(n)
                    pieces.append(ids[first + start:first + start + n].tobytes())
                    start += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(np.diff(at)[rows], pa.int64()), pa.array(pieces, pa.binary())],
                names=["id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, start long, length long, doc_tokens long, ids binary"
    return (rows.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))


def write_buckets(packed: DataFrame, folder: str) -> None:
    """Write the sequences with one sub-folder for each length, from which batches are drawn."""
    packed.write.partitionBy("length").parquet(folder)
