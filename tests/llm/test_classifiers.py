"""Language, toxicity and licence models on text made up for these tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ledgerspark.llm import languages, licences, toxicity

SYLLABLES = {"aa": "ka to ri mu ne sho".split(), "bb": "blen dar vrost ig um chel".split(), "cc": "éla oui tré ñu gö ça".split(),
             "zz": "pfi wux yol".split()}


def prose(lot, lang, words=60):
    return " ".join("".join(lot.choice(SYLLABLES[lang], lot.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    lot = np.random.default_rng(0)
    rows = [(k, prose(lot, lang), lang) for k, lang in enumerate(["aa", "bb", "cc"] * 60)] + [(999, None, "aa"), (998, "x", None)]
    return languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows_per_language=50)


def test_languages_and_mixtures(spark, model):
    lot = np.random.default_rng(1)
    texts = [prose(lot, lang) for lang in ("aa", "bb", "cc")] + [prose(lot, "aa", 70) + " " + prose(lot, "bb", 30)]
    texts += [None, "", "12 34 !?", "ka" * 100_000, "\u2764\ufe0f 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'z' lang_pred", "2 lang")
    got = languages.identify(docs, model).orderBy("doc_id").toPandas()
    assert got["lang_pred"].tolist() == ["aa", "bb", "cc", "aa", "und", "und", "und", "aa", "und"]
    assert got["lang_shares"][3]["aa"] == pytest.approx(0.7, abs=0.05) and len(got["lang_shares"][3]) == 2
    assert got["score"].between(0, 1).all() and (got["score"][4:7] == 0).all() and (got["score"][:3] == 1).all()


def test_long_texts_keep_their_words_in_pieces():
    text = prose(np.random.default_rng(5), "aa", 500) + "\n" + prose(np.random.default_rng(6), "cc", 500) + "  "
    cut = list(languages.pieces(text, 100))
    assert len(cut) > 20 and "".join(cut) == text
    whole = languages.trigrams([text])[0]
    assert np.concatenate([languages.trigrams([piece])[0] for piece in cut]).tolist() == whole.tolist()


def test_languages_without_labels(spark):
    none = languages.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert languages.identify(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none).first()["lang_pred"] == "und"


def examples(lot, n):
    """Made-up texts; every fifth holds invented insults and is labelled toxic."""
    return [(k, prose(lot, "aa") + (f" {lot.choice(['grumbod', 'grumbods', 'snarfel'])}, " * 2 if k % 5 == 0 else " ") + prose(lot, "bb"),
             int(k % 5 == 0)) for k in range(n)]


def test_toxicity_on_held_out_texts(spark):
    lot = np.random.default_rng(2)
    rows = examples(lot, 400)
    index = toxicity.train(spark.createDataFrame([*rows, (-1, None, 0), (-2, "x", None)], "doc_id long, text string, toxic int"))
    fresh = examples(lot, 100)
    docs = spark.createDataFrame([*fresh, (100, None, 0), (101, "", 0), (102, "a " * 200_000, 0)], "doc_id long, text string, y int")
    got = toxicity.score(docs.selectExpr("*", "1 score", "2 id"), index).orderBy("doc_id").toPandas()
    assert ((got["score"] >= 0.5) == (got["y"] == 1)).all()
    assert len(got["evidence"][0]) == 15 and len(got["evidence"][100]) == 0


def test_texts_beside_the_labels_give_the_same_examples(spark):
    rows = spark.createDataFrame(examples(np.random.default_rng(7), 200), "doc_id long, text string, toxic int")
    one = toxicity.train(rows, rows_per_label=30)
    two = toxicity.train(rows.drop("text"), rows_per_label=30, texts=rows.drop("toxic"))
    assert one.ids.tolist() == two.ids.tolist() and one.terms.tolist() == two.terms.tolist() and one.shift == two.shift


def plain_vector(text, weight, rarest):
    """Weights of a text's terms at unit length, term by term."""
    times = Counter(t for word in text.lower().split() for t in toxicity.terms(word))
    vector = {t: (1 + math.log(n)) * weight.get(t, rarest) for t, n in times.items()}
    length = math.sqrt(sum(w * w for w in vector.values()))
    return {t: w / length for t, w in vector.items()}


def test_each_term_is_hashed_once_and_counted_in_every_text(monkeypatch):
    # Made-up words that share their beginnings, with marks in and around them.
    texts = ["abcdefg abcdefh, (abcdefi) abcdefg", None, "", "don't ABCDEFG! x_y-abcdefz _abcdefg ...", "ñandúes ½ 漢字漢字漢 \u0130stanbul"]
    hashes, seen = toxicity.hashed, []
    monkeypatch.setattr(toxicity, "hashed", lambda names: seen.extend(names) or hashes(names))
    for text in (texts[:1], texts):
        seen.clear()
        counts = toxicity.count_terms(pa.array(text, pa.string()))
        if len(text) == 1:
            assert len(seen) == len(set(seen))
        for k, one in enumerate(text):
            own = slice(counts.starts[k], counts.starts[k + 1])
            lower = pc.utf8_lower(pa.scalar(one or "")).as_py()
            times = Counter(t for word in lower.split() for t in toxicity.terms(word))
            assert dict(zip(counts.hashes[counts.terms[own]].tolist(), counts.times[own].tolist())) == {
                int(hashes([t])[0]): n for t, n in times.items()}


def test_nearest_examples_are_exact(spark):
    lot = np.random.default_rng(4)
    rows = examples(lot, 300)
    index = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    having = Counter(t for _, text, _ in rows for t in {t for word in text.lower().split() for t in toxicity.terms(word)})
    rare = {t: math.log(1 + len(rows) / n) for t, n in having.items()}
    by_hash = dict(zip(index.terms.tolist(), index.weights.tolist()))
    weight = {t: by_hash[toxicity.hashed([t])[0]] for t in rare}
    assert len(by_hash) == len(rare) and all(weight[t] >= rare[t] - 1e-9 for t in rare)
    assert sum(weight[t] > 1.5 * rare[t] for t in rare) < 0.1 * len(rare)  # few terms are weighed up
    known = {k: plain_vector(text, weight, math.log(1 + len(rows))) for k, text, _ in rows}
    fresh = [(k, f"{text} {prose(lot, 'zz', 5)}") for k, text, _ in examples(lot, 30)] + [(98, "grumbod"), (99, f"grumbod {prose(lot, 'zz', 500)}")]
    got = toxicity.score(spark.createDataFrame(fresh, "doc_id long, text string"), index, neighbours=7).collect()
    for row in got:
        own = plain_vector(row["text"], weight, math.log(1 + len(rows)))
        cosines = sorted((-round(sum(w * known[k].get(t, 0) for t, w in own.items()), 9), k) for k in known)
        assert [e["example"] for e in row["evidence"]] == [k for c, k in cosines[:7] if c < 0]
        assert [e["cosine"] for e in row["evidence"]] == pytest.approx([-c for c, _ in cosines[:7] if c < 0])
    score = {r["doc_id"]: r["score"] for r in got}
    assert score[99] < score[98]  # one insult among 500 other words


def test_a_copy_of_a_toxic_example_is_toxic_without_common_insults(spark):
    lot = np.random.default_rng(8)
    rows = [*examples(lot, 300), (1000, prose(lot, "cc"), 1)]  # made up: the only toxic text in its language
    index = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    got = toxicity.score(spark.createDataFrame([(1, rows[-1][1])], "doc_id long, text string"), index).first()
    assert got["score"] >= 0.5 and got["evidence"][0]["example"] == 1000
    assert got["evidence"][0]["cosine"] == pytest.approx(1)


def test_no_labelled_examples(spark):
    index = toxicity.train(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert 0 <= toxicity.score(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), index).first()["score"] <= 1


def test_licence_notices(spark):
    lot = np.random.default_rng(3)
    notices = {1: ("Released under the MIT License.", "MIT"), 4: ("This work is licensed under CC BY-NC 4.0.", "CC-BY-NC"),
               7: ("Licensed under the Apache License, Version 2.0 (the \"License\");", "Apache-2.0")}
    rows = [(k, f"{prose(lot, 'aa', 30)}.\n{notices[k][0] if k in notices else 'He lost his driving licence.'} Then {prose(lot, 'bb', 9)}.")
            for k in range(60)] + [(60, None), (61, ""), (4, "Licensed under CC BY-NC 4.0.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 id", "2 passage", "3 row")
    got = sorted((r["doc_id"], r["licence"]) for r in licences.scan(docs, licences.train(docs)).collect())
    assert got == [(1, "MIT"), (4, "CC-BY-NC"), (4, "CC-BY-NC"), (7, "Apache-2.0")]
    none = docs.limit(0)
    assert licences.scan(none, licences.train(none)).count() == 0


def test_licences_inside_sentences_and_of_no_known_family(spark):
    lot = np.random.default_rng(9)
    lines = {  # made-up works under real licences
        "This file is part of Foo and is released under the MIT License.": "MIT",
        "Copyright 2020 The Foo Authors, licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "The tool Foo is released under the MIT License and comes with a manual.": "MIT",
        "All rights reserved.": "unknown", "Copyright 2021 Foo Ltd. All rights reserved.": "unknown",
        "Foo is released under the ISC License.": "unknown", "Licensed under the Foo Community License.": "unknown",
        "All of them reserved the rights to a table under the tree.": None}
    rows = [(k, f"{prose(lot, 'aa', 30)}.\n{line}") for k, line in enumerate(lines)] + [
        (k, f"{prose(lot, 'bb', 30)} under the {prose(lot, 'bb', 5)}") for k in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan(docs, licences.train(docs)).collect()}
    assert got == {k: licence for k, licence in enumerate(lines.values()) if licence}
