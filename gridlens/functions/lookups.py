"""Fixed lookups of the national grid warehouse, held as Column expressions.

They are small and fixed, so they are map literals inside expressions rather
than joined tables: no join, no shuffle, and they stay inside generated code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel keys of the feeds and their fuel ids, in id order.
FUEL_KEYS = ["wind", "solar", "hydro", "biomass", "nuclear", "imports", "other", "gas", "coal", "storage"]
FUEL_IDS = {key: i + 1 for i, key in enumerate(FUEL_KEYS)}
# Clean (low-carbon) fuels: wind, solar, hydro, biomass, nuclear.
CLEAN_FUEL_IDS = [1, 2, 3, 4, 5]
IMPORTS_ID = 6
GAS_ID = 8
STORAGE_ID = 10

# Tariff letter of each local region 1-14, in region order.
TARIFF_LETTERS = ["P", "N", "G", "F", "M", "D", "K", "E", "B", "A", "L", "H", "C", "J"]

# Aggregate regions: England, Scotland, Wales and the whole grid.
AREA_REGION_IDS = {"England": 15, "Scotland": 16, "Wales": 17, "GB": 18}
SCOTLAND_IDS = [1, 2]
WALES_IDS = [6, 7]


def _map_literal(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs.items())])


def fuel_id_of(fuel_key: Column) -> Column:
    """Fuel id for an exact fuel key (case and blanks matter); NULL when unknown."""
    return F.try_element_at(_map_literal(FUEL_IDS), fuel_key).cast("tinyint")


def region_of_letter(letter: Column) -> Column:
    """Local region id for a tariff letter; NULL when the letter is unknown."""
    pairs = {letter_: i + 1 for i, letter_ in enumerate(TARIFF_LETTERS)}
    return F.try_element_at(_map_literal(pairs), letter).cast("tinyint")


def region_country(region_id: Column) -> Column:
    """Country of a local region: 1-2 Scotland, 6-7 Wales, the others England."""
    return (
        F.when(region_id.isin(*SCOTLAND_IDS), F.lit("Scotland"))
        .when(region_id.isin(*WALES_IDS), F.lit("Wales"))
        .otherwise(F.lit("England"))
    )
