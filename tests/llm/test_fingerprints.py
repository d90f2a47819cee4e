"""Order MinHash fingerprints against a plain version of the choice of k-mers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerspark.llm import fingerprints


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    return {r["k"]: r["f"] for r in rows.select("k", fingerprints.order_minhash("text").alias("f")).collect()}


def test_order_and_repeats_matter(spark):
    words = [f"w{i}" for i in range(400)]
    text = " ".join(words)
    got = prints(spark, [text, text, "  ".join(words), " ".join(words[:200] + ["x"] * 200), " ".join(words[200:] + words[:200]),
                         "a b " * 50, "a b " * 100, None, "", " ", "one", "b a"])
    assert got[0] == got[1] == got[2] and len(got[0]) == 64
    share = lambda a, b: len(set(got[a]) & set(got[b])) / 64
    assert 0.05 < share(0, 3) < 0.4       # half of the text is the same
    assert 0.3 < share(0, 4) < 0.75       # the same words, but pairs across the halves change their order
    assert got[5] != got[6] and got[7] is None and got[8] == got[9] and got[10] != got[11]


def test_likeness(spark):
    df = spark.createDataFrame([("a b c d e f", "a b c d e f"), ("a b c", "x y z"), ("", "")], "a string, b string")
    df = df.select(fingerprints.order_minhash("a").alias("a"), fingerprints.order_minhash("b").alias("b"))
    assert [r[0] for r in df.select(fingerprints.likeness("a", "b")).collect()] == [1.0, 0.0, 1.0]
    assert df.select(F.length(fingerprints.as_text("a")) % 8).distinct().collect() == [(0,)]


def test_next_row_goes_round(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "NEIGHBOUR_ROWS", 3)
    ids = [0, 1, 2, 50, 51, 900, 901, 902, 903, 5000]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r["doc_id"]: r["next"]["text"] for r in fingerprints.with_next(rows, "doc_id", ["text"]).collect()}
    assert got == {i: f"t{ids[k - 1]}" for k, i in enumerate(ids)}
    assert fingerprints.with_next(rows.limit(1), "doc_id", ["text"]).first()["next"]["text"] == "t0"
    assert fingerprints.with_next(rows.limit(0), "doc_id", ["text"]).count() == 0
