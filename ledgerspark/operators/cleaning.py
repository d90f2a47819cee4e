"""The staging clean of the typed ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerspark.functions.text import clean_text, normalize_header_name
from ledgerspark.layout import NULL_TOKENS


def clean_ledger(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Null out missing-value tokens and fold accents in every text column.

    One projection; numbers and non-text columns pass unchanged, column order
    and names are kept. Idempotent: folded text holds no token or folded letter.
    """
    cols = [
        clean_text(F.col(f"`{f.name}`"), tokens).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns, each space in a name becoming an underscore."""
    return df.toDF(*[normalize_header_name(c) for c in df.columns])


#: A whole number without leading zeros, and one that may have decimals.
WHOLE_NUMBER = r"^-?(0|[1-9][0-9]*)\z"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?\z"


def infer_types(texts: DataFrame, name: str = "column_name", value: str = "value") -> DataFrame:
    """The narrowest type that fits all texts of each column: ``name, filled, leading_zeros, inferred_type``.

    ``texts`` has a row for each column and record. ``filled`` counts the texts
    that aren't null, and ``leading_zeros`` codes such as ``0007``, which a number
    would damage and which therefore stay text. The type is bigint, double or
    string. Everything is counted, so parts of the records can be summed up apart.
    """
    v = F.col(value)
    whole = v.rlike(WHOLE_NUMBER) & v.try_cast("bigint").isNotNull()
    counts = texts.groupBy(name).agg(
        F.count(v).alias("filled"), F.count_if(v.rlike(r"^0[0-9]+\z")).alias("leading_zeros"),
        F.count_if(whole).alias("whole"), F.count_if(v.rlike(NUMBER)).alias("numbers"))
    kind = (F.when(F.col("filled") == 0, "string").when(F.col("whole") == F.col("filled"), "bigint")
            .when(F.col("numbers") == F.col("filled"), "double").otherwise("string"))
    return counts.select(name, "filled", "leading_zeros", kind.alias("inferred_type"))
