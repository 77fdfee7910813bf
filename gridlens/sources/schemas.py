"""Declared schemas of the landed feed tables and the risk inputs.

Scans use these instead of inference, so a field the job does not declare is
ignored and a declared field missing from a file reads as NULL.
"""

FEED_FILES = (
    "file_id bigint, source string, window_start date, window_end date, file_path string, "
    "settled boolean, compressed_bytes bigint, fetched_at timestamp_ntz, "
    "modified_at timestamp_ntz, loaded_at timestamp_ntz"
)
REGIONAL_FEED = (
    "file_id bigint, period_from string, regionid tinyint, "
    "intensity struct<forecast:int, index:string>, "
    "generationmix array<struct<fuel:string, perc:double>>"
)
NATIONAL_FEED = (
    "file_id bigint, period_from string, "
    "intensity struct<forecast:int, actual:int, index:string>, "
    "generationmix array<struct<fuel:string, perc:double>>"
)
GENERATION_FEED = (
    "file_id bigint, datetime string, gas string, coal string, nuclear string, wind string, "
    "wind_emb string, hydro string, imports string, biomass string, other string, "
    "solar string, storage string"
)
PRICE_FEED = (
    "file_id bigint, product string, part_from string, part_to string, "
    "regions map<string, array<struct<valid_from:string, p:double>>>"
)
WEATHER_FEED = (
    "file_id bigint, position int, hourly struct<time:array<string>, "
    "wind_speed_100m:array<double>, shortwave_radiation:array<double>, temperature_2m:array<double>>"
)
CAPACITY_RECORDS = "file_id bigint, dataset string, edition string, record map<string,string>"
GUST_DAYS = "region_id int, day date, gust_ms double"
FLOOD_WARNINGS = "issued timestamp_ntz, ea_area string, code string, name string, type string"
FLOOD_AREAS = "code string, lat double, lon double, region_id int"
REGION_BOUNDARIES = "feature_id bigint, name string, coordinates array<array<array<array<double>>>>"
INSURED_PORTFOLIO = "region_id int, region string, properties bigint"
LOSS_EVENTS = (
    "name string, start_day date, end_day date, abi double, abi_wind double, abi_note string, "
    "fits string, role string"
)

TABLES = {
    "feed_files": FEED_FILES,
    "regional_feed": REGIONAL_FEED,
    "national_feed": NATIONAL_FEED,
    "generation_feed": GENERATION_FEED,
    "price_feed": PRICE_FEED,
    "weather_feed": WEATHER_FEED,
    "capacity_records": CAPACITY_RECORDS,
    "gust_days": GUST_DAYS,
    "flood_warnings": FLOOD_WARNINGS,
    "flood_areas": FLOOD_AREAS,
    "region_boundaries": REGION_BOUNDARIES,
    "insured_portfolio": INSURED_PORTFOLIO,
    "loss_events": LOSS_EVENTS,
}


def _records(table: str) -> str:
    """A document that lists the rows of a feed table as they are."""
    return f"data array<struct<{table.removeprefix('file_id bigint, ')}>>"


# Nested JSON payload documents as landed, one document per file (whole-file reads).
REGIONAL_PAYLOAD = (
    "data array<struct<from:string, regions:array<struct<regionid:tinyint, "
    "intensity:struct<forecast:int, index:string>, "
    "generationmix:array<struct<fuel:string, perc:double>>>>>>"
)
NATIONAL_PAYLOAD = (
    "data array<struct<from:string, intensity:struct<forecast:int, actual:int, index:string>, "
    "generationmix:array<struct<fuel:string, perc:double>>>>"
)
PAYLOADS = {
    "regional": REGIONAL_PAYLOAD,
    "national": NATIONAL_PAYLOAD,
    "generation_mix": NATIONAL_PAYLOAD,
    "generation": _records(GENERATION_FEED),
    "price": _records(PRICE_FEED),
    "weather": _records(WEATHER_FEED),
    "capacity": _records(CAPACITY_RECORDS),
}
