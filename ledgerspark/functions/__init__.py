"""Scalar column functions: built-in Spark expressions only, so they stay
inside whole-stage code generation."""

from ledgerspark.functions.text import (
    fold_accents, null_tokens, clean_text, normalize_label, normalize_header_name,
)
from ledgerspark.functions.periods import month_number, period_date, period_key
from ledgerspark.functions.arithmetic import safe_divide

__all__ = [
    "fold_accents", "null_tokens", "clean_text", "normalize_label", "normalize_header_name",
    "month_number", "period_date", "period_key", "safe_divide",
]
