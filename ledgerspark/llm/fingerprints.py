"""Document fingerprints that follow edit distance: Order MinHash, in column expressions.

A document's k-mers of words are numbered by occurrence, so repeats count as
different. Numbered k-mers are hashed into buckets; in each bucket the few with
the smallest hashes are chosen, put back into the order of the text and hashed
together. Two fingerprints agree in a bucket only if the same k-mers were chosen
and stand in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from ledgerspark.llm.common import let

BUCKET_BITS = 6
#: Rows of one window partition when each row is given its successor.
NEIGHBOUR_ROWS = 8192


def _pack(hashed: Column, place: Column) -> Column:
    """32 bits of a hash above a 31-bit position, as a positive long."""
    return F.shiftleft(hashed.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(place.cast("long"))


def _hash(packed: Column) -> Column:
    return F.shiftright(packed, 31)


def _place(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")


def _bucket(packed: Column) -> Column:
    return F.shiftright(packed, 63 - BUCKET_BITS)


def order_minhash(text: str | Column, words_each: int = 2, chosen: int = 2) -> Column:
    """The fingerprint of ``text``: an integer for each bucket with a k-mer, the bucket's number in its low bits.

    K-mers have ``words_each`` words, fewer at the end of the text, and each
    bucket chooses up to ``chosen`` of them. A text without words has one empty
    k-mer; a null text gives null.
    """
    text = F.col(text) if isinstance(text, str) else text

    def kmers(words: Column) -> Column:
        return F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, words_each))))

    def numbered(kmer: Column) -> Column:
        """Packed hashes of all k-mers with their occurrence numbers, in ascending order."""
        def by_run(ordered: Column) -> Column:
            starts = F.filter(F.transform(ordered, lambda x, i: F.when(
                (i == 0) | (_hash(x) != _hash(F.get(ordered, i - 1))), i)), lambda i: i.isNotNull())
            return let(starts, lambda first: F.flatten(F.transform(first, lambda s, j: F.transform(
                F.slice(ordered, s + 1, F.coalesce(F.get(first, j + 1), F.size(ordered)) - s),
                lambda x, n: _pack(F.xxhash64(_hash(x), n), _place(x))))))
        return F.sort_array(let(F.sort_array(F.transform(kmer, lambda h, i: _pack(h, i))), by_run))

    def sketch(kmer: Column, ordered: Column) -> Column:
        heads = F.filter(F.transform(ordered, lambda x, i: F.when(
            (i == 0) | (_bucket(x) != _bucket(F.get(ordered, i - 1))), i)), lambda i: i.isNotNull())

        def together(i: Column) -> Column:
            bucket = _bucket(F.get(ordered, i))
            least = F.filter(F.slice(ordered, i + 1, chosen), lambda x: _bucket(x) == bucket)
            in_order = F.sort_array(F.transform(least, _place))
            joint = F.xxhash64(F.transform(in_order, lambda p: F.get(kmer, p)))
            return F.shiftleft(joint, BUCKET_BITS).bitwiseOR(bucket).bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")

        return F.transform(heads, together)

    words = F.split(F.trim(F.regexp_replace(text, r"[\x09-\x0D]", " ")), " +")
    return let(let(words, kmers), lambda kmer: let(numbered(kmer), lambda ordered: sketch(kmer, ordered)))


def likeness(a: str, b: str) -> Column:
    """Share of the buckets used by either fingerprint in which both agree, from 0 to 1."""
    used = lambda c: F.transform(F.col(c), lambda x: x.bitwiseAND(F.lit((1 << BUCKET_BITS) - 1)))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(used(a), used(b)))


def as_text(fingerprint: str) -> Column:
    """The fingerprint in hexadecimal, eight digits for each bucket."""
    return F.array_join(F.transform(F.col(fingerprint), lambda x: F.right(F.lpad(F.hex(x), 8, "0"), F.lit(8))), "")


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``next``, a struct of ``columns`` of the row with the next smaller id; after the last, the first.

    Ids are distinct integers. Rows are dealt by id range and shuffled once;
    only the row that heads a range goes to a second one, whose last row needs it.
    """
    span = rows.agg(F.min(id_col), F.max(id_col), F.count("*")).first()
    low, width = span[0] or 0, 1 + ((span[1] or 0) - (span[0] or 0)) // (1 + span[2] // NEIGHBOUR_ROWS)
    part = F.floor((F.col(id_col) - F.lit(low)) / F.lit(width))
    heads = rows.groupBy(part.alias("p")).agg(F.max(id_col).alias("_head"))
    after = F.lead("p").over(Window.orderBy("p"))
    heads = heads.select("_head", F.coalesce(after, F.min("p").over(Window.partitionBy(F.lit(0)))).alias("_to"))
    # One row for about NEIGHBOUR_ROWS rows of the table.
    dealt = rows.join(F.broadcast(heads), F.col(id_col) == F.col("_head"), "left").withColumn(
        "_p", F.explode(F.when(F.col("_to").isNull(), F.array(part)).otherwise(F.array(part, F.lit(None).cast("long")))))
    dealt = dealt.withColumn("_guest", F.col("_p").isNull()).withColumn("_p", F.coalesce("_p", "_to"))
    order = Window.partitionBy("_p").orderBy("_guest", F.desc(id_col))
    return (dealt.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_guest"))
            .drop("_head", "_to", "_p", "_guest"))
