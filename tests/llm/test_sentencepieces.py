"""Token ids and decoded texts are those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from ledgerspark.llm import sentencepieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  a  b ", "\u2581x", "a \u2581 b", "a\x00b", "x" * 50, " " * 37 + "b" + " " * 9, "日本語 テ𠮷🙂",
         "\n\n\tif x:\n        y", "<s> </s><unk><0x41>", "naïve café", "word " * 4000, "\ufeffx\u3000y"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def vocab():
    with open(MODEL, "rb") as file:
        return sentencepieces.vocabulary(file.read())


def test_whole_table(spark, library):
    docs = spark.createDataFrame([*enumerate(TEXTS), (0, "again"), (None, "no id")], "doc_id long, text string").selectExpr(
        "*", "1 id", "'old' decoded")
    got = sentencepieces.tokenize(docs, MODEL).toPandas()
    want = [library.encode(t or "") for t in got["text"]]
    assert len(got) == len(TEXTS) + 2 and [list(x) for x in got["ids"]] == want
    assert got["decoded"].tolist() == library.decode(want)
    assert sentencepieces.tokenize(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("letters, longest", [("  \u2581abcdehtr.-=\n\té日а🙂", 60), ("abc", 900), (" a", 400), ("the in", 200)])
def test_random_texts(library, vocab, letters, longest):
    lot = random.Random(7)
    texts = ["".join(lot.choice(letters) for _ in range(lot.randint(0, longest))) for _ in range(400)]
    got = sentencepieces.Encoder(vocab).encode(pa.array(texts, pa.string()))
    assert got.to_pylist() == library.encode(texts)
    assert sentencepieces.decode(got, vocab).to_pylist() == library.decode(library.encode(texts))


def test_long_runs_are_finished_one_by_one(library, vocab, monkeypatch):
    monkeypatch.setattr(sentencepieces.merge_words, "__defaults__", (2,))
    texts = ["a" * 3000, " " * 3000, "inthetheanother" * 200]
    assert sentencepieces.Encoder(vocab).encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_bytes_that_are_no_text(library, vocab):
    lot = random.Random(3)
    lists = [[lot.choice((lot.randint(3, 258), lot.randint(259, 31999), 0)) for _ in range(lot.randint(0, 8))] for _ in range(2000)]
    assert sentencepieces.decode(pa.array(lists, pa.list_(pa.int32())), vocab).to_pylist() == library.decode(lists)
