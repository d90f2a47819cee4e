"""Arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def safe_divide(numerator: Column, denominator: Column, alternate: float = 0.0) -> Column:
    """``numerator / denominator``, or ``alternate`` when the denominator is null or 0.

    Under ANSI mode ``x / 0`` raises, so the zero test comes first.
    """
    return (F.when(denominator.isNull() | (denominator == 0), F.lit(alternate))
            .otherwise(numerator / denominator))
