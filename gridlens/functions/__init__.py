"""Column-level helpers shared by every job."""

from gridlens.functions.columns import (
    half_up,
    parse_utc_minute,
    parse_utc_text,
    season_of_month,
    uniform_hash,
)
from gridlens.functions.lookups import (
    CLEAN_FUEL_IDS,
    FUEL_IDS,
    FUEL_KEYS,
    TARIFF_LETTERS,
    fuel_id_of,
    region_country,
    region_of_letter,
)
from gridlens.functions.timekeys import add_local_time_keys

__all__ = [
    "CLEAN_FUEL_IDS",
    "FUEL_IDS",
    "FUEL_KEYS",
    "TARIFF_LETTERS",
    "add_local_time_keys",
    "fuel_id_of",
    "half_up",
    "parse_utc_minute",
    "parse_utc_text",
    "region_country",
    "region_of_letter",
    "season_of_month",
    "uniform_hash",
]
