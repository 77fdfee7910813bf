"""Small Column builders: parsing, rounding, seasons and reproducible uniforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**53: uniforms are built from the low 53 bits of a 64-bit hash.
_TWO_53 = float(2**53)


def parse_utc_minute(text: Column | str) -> Column:
    """First 16 characters of an ISO time (``2024-01-01T00:30Z``) as a zone-less UTC timestamp.

    Text that does not parse gives NULL instead of failing the job.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.substring(col, 1, 16).try_cast("timestamp_ntz")


def parse_utc_text(text: Column | str) -> Column:
    """A whole ISO time text (``2025-01-22T00:30:00``) as a zone-less timestamp, NULL if bad."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("timestamp_ntz")


def half_up(col: Column | str, places: int = 0) -> Column:
    """Round half away from zero, the rounding the marts publish.

    The value is first fixed at nine decimals, so a mean that lands a few ulps
    below a tie (because of summation order) still rounds as the exact value.
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col.cast("decimal(38,9)"), places).cast("double")


def half_even(col: Column | str, places: int = 0) -> Column:
    """Round half to even (the loss model's rounding), fixed at nine decimals first."""
    col = F.col(col) if isinstance(col, str) else col
    return F.bround(col.cast("decimal(38,9)"), places).cast("double")


def season_of_month(month: Column) -> Column:
    """Meteorological season: Winter is December to February."""
    return (
        F.when(month.isin(12, 1, 2), F.lit("Winter"))
        .when(month.isin(3, 4, 5), F.lit("Spring"))
        .when(month.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Autumn"))
    )


def uniform_hash(*parts: Column) -> Column:
    """A uniform number in (0, 1) that depends only on ``parts``.

    Built from ``xxhash64`` so that a simulated draw is the same whichever
    partition or executor computes it.
    """
    bits = F.xxhash64(*parts).bitwiseAND(F.lit((1 << 53) - 1))
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def truncate_hour(ts: Column | str) -> Column:
    """Start of the hour of a zone-less timestamp, staying zone-less."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def date_of_key(date_key: Column | str) -> Column:
    """A yyyymmdd integer key as a date."""
    col = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.to_date(col.cast("string"), "yyyyMMdd")


def key_of_date(day: Column) -> Column:
    """A date as a yyyymmdd integer key."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")
