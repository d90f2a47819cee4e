"""The corpus operators applied to a folder of input tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame with a row for
each row of its table, or for each piece or neighbour of one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerspark.llm import (
    fingerprints, languages, licences, mixing, neighbours, packing, sentencepieces, simhash, toxicity,
    vector_codes, warc, whitening, wrappers)
from ledgerspark.llm.common import finite_vectors, stored, word_count
from ledgerspark.session import checkpoint_dir
from ledgerspark.sources.tables import read_table


def fold(of: int):
    """A document's fold from 0 to ``of - 1``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def language_model(spark: SparkSession, tables_dir: str) -> languages.Model:
    """Letter statistics of the languages of two thirds of the documents; the rest is held out."""
    return languages.train(read_table(spark, tables_dir, "documents").where(fold(3) != 1))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading language of every document, and its share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = languages.identify(docs, language_model(spark, tables_dir))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "lang_shares")


def toxicity_examples(spark: SparkSession, tables_dir: str) -> toxicity.Examples:
    """Labelled documents to compare with, from four fifths of the labels; the rest is held out."""
    labels = read_table(spark, tables_dir, "labels").where(fold(5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.train(labels, texts=docs)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, with the labelled examples nearest to it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = toxicity.score(docs, toxicity_examples(spark, tables_dir))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document that near-duplicate links reach."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in the web archives written from the pages table."""
    folder = f"{checkpoint_dir(spark)}/archives"
    records = warc.read(warc.write(read_table(spark, tables_dir, "pages"), folder))
    page = lambda c: F.regexp_extract(c, r"(\d+)$", 1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 100 = 0"))


def source_weights(names: list[str | None]) -> list[int]:
    """Weights 3, 1 and 2 in turn for the sources in their order."""
    return [(3, 1, 2)[k % 3] for k in range(len(names))]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture with source weights 3, 1, 2, repeating, takes of every document."""
    sized = stored(read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    mixed = mixing.mix(sized, source_weights, size_col="words")
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def vocabulary() -> packing.Vocabulary:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training sequence that the documents are cut into, with a checksum of its token ids."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint against that of its text with the second half replaced, and the next document's.

    The next document is the one with the next smaller id, after the last one the first.
    """
    half = (F.col("n_chars") / 2).cast("long")
    docs = (read_table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("*", fingerprints.order_minhash("text").alias("print")))
    pairs = fingerprints.with_next(docs, "doc_id", ["text", "print"]).withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next.text", half))
    # The generator keeps the edited text's fingerprint from being worked out again for each use.
    edits = pairs.select("doc_id", "n_chars", "print", F.col("next.print").alias("next_print"), edited.alias("edited")).select(
        "doc_id", "n_chars", "print", "next_print", F.inline(F.array(F.struct(
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            fingerprints.order_minhash("edited").alias("edited_print")))))
    return edits.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text("print").alias("fingerprint"),
        fingerprints.as_text("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness("print", "edited_print").alias("near_edited"),
        fingerprints.likeness("print", "next_print").alias("near_next"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that states a licence, with the licence's family."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.scan(docs, licences.train(docs))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = wrappers.extract(pages, wrappers.infer(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of SentencePiece tokens, with digests of their ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentencepieces.tokenize(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 16 leading components of the distinct vectors, each scaled to unit variance."""
    vectors = (finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
               .select("vec_id", whitening.steps(F.col("embedding")).alias("vector")))
    model = whitening.fit(vectors)
    rows = whitening.whiten(vectors, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                       "whitened", explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with the squared error of its code and the sum of those errors for its label."""
    vectors = (finite_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
               .select("vec_id", "label", vector_codes.steps(F.col("embedding")).alias("vector")))
    codebooks = vector_codes.fit(vectors)
    coded = stored(vector_codes.compress(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.digest(codebooks)).alias("codebooks_sha256"))
