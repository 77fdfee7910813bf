"""Capacity records (projection editions and adequacy targets) to the capacity table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.columns import half_up

# Trimmed, lower-cased projection technology spellings and the name each maps to.
TECHNOLOGY_SPELLINGS = {
    "offshore wind": "Offshore wind",
    "onshore wind": "Onshore wind",
    "solar": "Solar",
    "solar pv": "Solar",
    "battery": "Batteries",
    "batteries": "Batteries",
}
# Technology names accepted exactly in adequacy records.
TECHNOLOGIES = ["Offshore wind", "Onshore wind", "Solar", "Batteries"]
CAPACITY_VARIABLE = "Capacity (MW)"
OUTLOOK_PREFIX = "Ten Year"
TARGET_FUTURE_YEAR = "2030/31"
NEW_MW_KEY = "Installed_Capacity_in_MW"
OLD_MW_KEY = "Installed Capacity (MW)"


def _get(key: str) -> F.Column:
    return F.try_element_at(F.col("record"), F.lit(key))


def _technology(type_text: F.Column) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for pair in TECHNOLOGY_SPELLINGS.items() for x in pair])
    return F.try_element_at(mapping, F.lower(F.trim(type_text)))


def capacity_scenarios(capacity_records: DataFrame) -> DataFrame:
    """One row per projection record and year key: (edition, scenario, technology, year, mw).

    Year keys are four digits starting 1 or 2; values lose their thousands
    commas and non-numbers are skipped. Records that name no scenario are
    dropped. Nothing is summed here.
    """
    fes = capacity_records.filter(
        (F.col("dataset") == "fes") & (_get("Variable") == F.lit(CAPACITY_VARIABLE))
    )
    fes = fes.select(
        F.col("edition").try_cast("smallint").alias("edition"),
        F.coalesce(F.nullif(_get("Scenario"), F.lit("")), F.nullif(_get("Pathway"), F.lit(""))).alias("scenario"),
        _technology(_get("Type")).alias("technology"),
        F.explode(F.col("record")).alias("key", "value"),
    ).filter(F.col("scenario").isNotNull() & F.col("technology").isNotNull() & F.col("key").rlike("^[12][0-9]{3}$"))
    out = fes.select(
        "edition",
        "scenario",
        "technology",
        F.col("key").cast("smallint").alias("year"),
        F.regexp_replace("value", ",", "").try_cast("double").alias("mw"),
    )
    return out.filter(F.col("mw").isNotNull())


def capacity_actuals(scenarios: DataFrame) -> DataFrame:
    """Built capacity: each edition's previous year, summed within a scenario, MAX over scenarios."""
    totals = (
        scenarios.filter(F.col("year") == F.col("edition") - 1)
        .groupBy("edition", "scenario", "technology", "year")
        .agg(F.sum("mw").alias("mw"))
        .filter(F.col("mw") > 0)
    )
    best = totals.groupBy("technology", "year").agg(
        F.max("mw").alias("capacity_mw"), F.max("edition").alias("edition")
    )
    return best.select(
        "technology",
        F.col("year").cast("smallint").alias("year"),
        F.lit("actual").alias("basis"),
        F.concat(F.lit("NESO FES "), F.col("edition").cast("string")).alias("source_name"),
        "capacity_mw",
    )


def capacity_outlook(scenarios: DataFrame, year: int = 2030) -> DataFrame:
    """Projected capacity in ``year`` from the newest edition's Ten Year scenarios."""
    newest = scenarios.agg(F.max("edition").alias("newest"))
    rows = scenarios.join(F.broadcast(newest), F.col("edition") == F.col("newest")).filter(
        F.col("scenario").startswith(OUTLOOK_PREFIX) & (F.col("year") == year)
    )
    out = rows.groupBy("technology").agg(F.sum("mw").alias("capacity_mw"), F.min("scenario").alias("source_name"))
    return out.select(
        "technology",
        F.lit(year).cast("smallint").alias("year"),
        F.lit("outlook").alias("basis"),
        "source_name",
        "capacity_mw",
    )


def capacity_targets(capacity_records: DataFrame, future_year: str = TARGET_FUTURE_YEAR, year: int = 2030) -> DataFrame:
    """Target capacity: adequacy records of ``future_year`` with exact technology names, summed."""
    rows = capacity_records.filter(
        (F.col("dataset") == "adequacy")
        & (_get("Future Year") == F.lit(future_year))
        & _get("Technology").isin(*TECHNOLOGIES)
    )
    mw_text = F.when(F.map_contains_key("record", F.lit(NEW_MW_KEY)), _get(NEW_MW_KEY)).otherwise(_get(OLD_MW_KEY))
    rows = rows.select(_get("Technology").alias("technology"), mw_text.try_cast("double").alias("mw")).filter(
        F.col("mw").isNotNull()
    )
    out = rows.groupBy("technology").agg(F.sum("mw").alias("capacity_mw"))
    return out.select(
        "technology",
        F.lit(year).cast("smallint").alias("year"),
        F.lit("target").alias("basis"),
        F.lit(f"adequacy {future_year}").alias("source_name"),
        "capacity_mw",
    )


def load_capacity(capacity_records: DataFrame) -> DataFrame:
    """Capacity table: actual, outlook and target MW per technology, MW rounded to an integer."""
    scenarios = capacity_scenarios(capacity_records)
    parts = [capacity_actuals(scenarios), capacity_outlook(scenarios), capacity_targets(capacity_records)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "technology", "year", "basis", "source_name", half_up(F.col("capacity_mw"), 0).cast("decimal(9,0)").alias("capacity_mw")
    )
