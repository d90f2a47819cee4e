"""Period expressions: month labels to dates and calendar keys."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F

from ledgerspark.layout import MONTH_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(label: Column | str, names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """1 to 12 for a month name, null for any other label (quarters, the year)."""
    mapping = F.create_map(*chain.from_iterable((F.lit(n), F.lit(i + 1)) for i, n in enumerate(names)))
    return F.try_element_at(mapping, _col(label))


def period_date(year: Column | str, label: Column | str,
                names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """First day of the month named by ``label`` in ``year``; null for non-month labels."""
    return F.make_date(_col(year), month_number(label, names), F.lit(1))


def period_key(territory: Column | str, period: Column | str) -> Column:
    """Territory text followed by the ISO period date, no separator; never null."""
    return F.concat(F.coalesce(_col(territory), F.lit("")),
                    F.coalesce(F.date_format(_col(period), "yyyy-MM-dd"), F.lit("")))
