"""Small Column helpers for text work inside SQL expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def replace_matches(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """Put ``change(match)`` in place of every match of ``pattern``; texts without a match pass unread."""
    gaps = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    joined = F.array_join(F.zip_with(gaps, F.concat(found, F.array(F.lit(""))), lambda gap, new: F.concat(gap, new)), "")
    return F.when(text.rlike(pattern), joined).otherwise(text)
