"""Packed sequences put together again give each document's token ids."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm import packing

TEXTS = [None, "", " ", "  ", "x", " x", "x ", "a  b", "a \n b", "a\n\n b c", "\n\nx", "don't we'll  it's", "a  b  c",
         "日本語 テキスト", "naïve café 12345 67", "<|endoftext|>x", "a  <|endoftext|> b<|endoftext|>", "tab\tand\r\nline ", "word " * 3000 + "end", "lone\n", "a\n b"]


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_pieces_join_to_the_tokens_of_each_text(spark, ranks):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 id", "2 ids", "3 start")
    got = packing.pack(docs, ranks, longest=256).toPandas()
    assert got["sequence_id"].is_unique
    assert (got["length"] & (got["length"] - 1) == 0).all() and got["length"].max() <= 256 and (got["offset"] == 0).all()
    for k, text in enumerate(TEXTS):
        pieces = got[got["doc_id"] == k].sort_values("start")
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == reference.encode(text or "", add_special_tokens=False).ids + [1], text
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum().tolist()[:-1]]
        assert (pieces["doc_tokens"] == len(ids)).all()


def test_lengths():
    assert packing.lengths(5000, 2048) == [2048, 2048, 512, 256, 128, 8]
    assert packing.lengths(1, 2048) == [1]


def test_empty_table_and_bad_length(spark, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, ranks).count() == 0
    with pytest.raises(ValueError):
        packing.pack(none, ranks, longest=1000)


def test_buckets_hold_equal_lengths(spark, ranks, tmp_path):
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    packing.write_buckets(packing.pack(docs, ranks), f"{tmp_path}/out")
    assert sorted(p.name for p in (tmp_path / "out").glob("length=*")) == ["length=1", "length=2", "length=4"]
