"""Loading the whole warehouse from raw JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.plans.facts import FACT_COLUMNS, FACT_SCHEMAS
from gridlens.sources import capacity, documents, loaders, payloads, sinks
from gridlens.sources.tables import Tables

#: The table that holds the parsed payload of each source.
FEEDS = {
    "regional": "regional_feed", "national": "national_feed", "generation_mix": "national_feed",
    "generation": "generation_feed", "price": "price_feed", "weather": "weather_feed", "capacity": "capacity_records",
}
#: Facts whose rows lie together by window when they are made.
DEALT = ("regional_intensity", "regional_mix")


def land_documents(tables: Tables, folder: str) -> None:
    """Write the payload of every landed file as one JSON document."""
    for source, feed in FEEDS.items():
        documents.write_documents(tables.feed_files, source, getattr(tables, feed), folder)


def facts_of_documents(spark: SparkSession, feed_files: DataFrame, folder: str) -> dict[str, DataFrame]:
    """The eight facts, from the documents in ``folder`` and the list of landed files alone.

    Only the copy that counts for each window is parsed, but all documents of the
    capacity records. A chosen national document without a half-hour of its window fails.
    """
    # One copy per source and calendar window.
    chosen = payloads.latest_files(feed_files).select("source", "file_id").collect()

    def feed(source: str) -> DataFrame:
        return documents.read_documents(spark, folder, source, [row.file_id for row in chosen if row.source == source])

    national = feed("national")
    loaders.require_national_periods(feed_files, national)
    entries = loaders.regional_entries(feed_files, feed("regional"))
    return {
        "national_intensity": loaders.load_national_intensity(feed_files, national),
        "national_mix": loaders.load_national_mix(feed_files, feed("generation_mix")),
        "regional_intensity": loaders.regional_intensity_from_entries(entries, deal=loaders.by_window),
        "regional_mix": loaders.regional_mix_from_entries(entries, deal=loaders.by_window),
        "weather": loaders.load_weather(feed_files, feed("weather")),
        "generation": loaders.load_generation(feed_files, feed("generation")),
        "prices": loaders.load_prices(feed_files, feed("price")),
        "capacity": capacity.load_capacity(documents.read_documents(spark, folder, "capacity")),
    }


def _stored(spark: SparkSession, name: str, fact: DataFrame, folder: str) -> DataFrame:
    """Write a fact as a table and read it back."""
    path = f"{folder}/{name}"
    name = "price" if name == "prices" else name
    if name == "capacity":
        sinks.write_table(fact, path)
    else:
        sinks.write_fact(fact, path, dealt=name in DEALT)
    return sinks.read_fact(spark, path, FACT_SCHEMAS[name]).select(*FACT_COLUMNS[name])


def load_json_documents(spark: SparkSession, root: str) -> DataFrame:
    """Land every payload as a JSON document, load all facts from the documents, and report rows and periods per fact."""
    tables = Tables(spark, root)
    folder = sinks.new_run_dir(spark, "landing")
    land_documents(tables, f"{folder}/documents")
    report = None
    for name, fact in facts_of_documents(spark, tables.feed_files, f"{folder}/documents").items():
        stored = _stored(spark, name, fact, f"{folder}/facts")
        start = F.lit(None).cast("timestamp_ntz") if name == "capacity" else F.col(stored.columns[0])
        row = stored.agg(F.count("*").alias("row_count"), F.min(start).alias("first_period"), F.max(start).alias("last_period"))
        row = row.select(F.lit(name).alias("fact"), "*")
        report = row if report is None else report.unionByName(row)
    return report
