"""Text cleaning expressions used by staging and the audits."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerspark.layout import FOLD_FROM, FOLD_TO, LOST_LETTER, NULL_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null for a value exactly equal to one of ``tokens``; case and spaces matter."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def fold_accents(c: Column | str) -> Column:
    """Fold the fifteen accented letters to plain ones and delete U+FFFD.

    ``translate`` deletes characters of the match list that have no
    counterpart, so the lost-letter mark goes last and unmatched. No other
    Unicode normalisation happens: other accents and combining marks survive.
    """
    return F.translate(_col(c), FOLD_FROM + LOST_LETTER, FOLD_TO)


def clean_text(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Missing-value tokens to null, then the accent fold (the staging order)."""
    return fold_accents(null_tokens(c, tokens))


def normalize_label(c: Column | str) -> Column:
    """Trim spaces at both ends, collapse inner runs of spaces, upper-case."""
    return F.upper(F.regexp_replace(F.trim(_col(c)), " +", " "))


def normalize_header_name(name: str) -> str:
    """Header names with spaces become names with underscores."""
    return name.replace(" ", "_")
