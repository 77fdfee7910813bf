"""All facts loaded from raw JSON documents equal those loaded from parsed tables."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pytest

from gridlens.plans import landing
from gridlens.plans.facts import FACT_COLUMNS, Facts
from gridlens.sources import capacity, documents, loaders
from gridlens.sources.schemas import CAPACITY_RECORDS, FEED_FILES, NATIONAL_FEED, PRICE_FEED
from gridlens.sources.tables import Tables


def one_file(spark, source):
    """Made-up list of landed files with one day of ``source``."""
    time = datetime(2026, 1, 9)
    return spark.createDataFrame(
        [(1, source, date(2026, 1, 1), date(2026, 1, 2), "landing/1", True, 10, time, time, None)], FEED_FILES
    )


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_facts_equal_those_of_the_parsed_tables(spark, folder, request):
    root = request.getfixturevalue(folder)
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    tables = Tables(spark, root)
    landing.land_documents(tables, target)
    landed = sum(len([one for one in os.listdir(f"{target}/{source}") if one.startswith("file_id=")]) for source in landing.FEEDS)
    assert landed == tables.feed_files.count()
    expected = Facts(spark, root)
    for name, fact in landing.facts_of_documents(spark, tables.feed_files, target).items():
        name = {"prices": "price"}.get(name, name)
        want, got = expected.fact(name), fact.select(*FACT_COLUMNS[name])
        assert got.count() == want.count(), name
        assert got.exceptAll(want).isEmpty(), name


def test_report_has_a_row_per_fact(spark, sf0001):
    rows = {row.fact: row for row in landing.load_json_documents(spark, sf0001).collect()}
    assert len(rows) == 8
    generation = Facts(spark, sf0001).generation
    assert rows["generation"].row_count == generation.count()
    assert rows["generation"].first_period == generation.agg({"period_start_utc": "min"}).first()[0]
    assert rows["capacity"].row_count > 0 and rows["capacity"].first_period is None


def test_national_document_without_a_half_hour_fails(spark):
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    files = one_file(spark, "national")
    documents.write_documents(files, "national", spark.createDataFrame([], NATIONAL_FEED), target)
    with pytest.raises(ValueError, match="2026-01-01"):
        loaders.require_national_periods(files, documents.read_documents(spark, target, "national"))


def test_unknown_tariff_letter_without_rates_fails(spark):
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    files = one_file(spark, "price")
    feed = spark.createDataFrame([(1, "AGILE", "2026-01-01", "2026-01-02", {"Z": []})], PRICE_FEED)
    documents.write_documents(files, "price", feed, target)
    with pytest.raises(Exception, match="unknown tariff letter: Z"):
        loaders.load_prices(files, documents.read_documents(spark, target, "price")).collect()


def test_unreadable_document_is_named_unless_another_copy_counts(spark):
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    for number, text in [(1, '{"data": [{"datetime": "2026-01-01T00:00:00", "gas": "5"}]}'), (2, '{"data": [{"datet')]:
        os.makedirs(f"{target}/generation/file_id={number}")
        with open(f"{target}/generation/file_id={number}/part.txt", "w") as out:
            out.write(text)  # the second one is cut off on purpose
    assert [row.gas for row in documents.read_documents(spark, target, "generation", [1]).collect()] == ["5"]
    with pytest.raises(Exception, match="unreadable document: .*file_id=2"):
        documents.read_documents(spark, target, "generation").collect()


def test_null_and_missing_capacity_fields_stay_apart(spark):
    """An empty new field hides the old one; a missing one doesn't."""
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    common = {"Future Year": "2030/31", capacity.OLD_MW_KEY: "7"}
    feed = spark.createDataFrame(
        [(1, "adequacy", None, {**common, "Technology": "Solar", capacity.NEW_MW_KEY: None}),
         (1, "adequacy", None, {**common, "Technology": "Batteries"})], CAPACITY_RECORDS)
    documents.write_documents(one_file(spark, "capacity"), "capacity", feed, target)
    targets = capacity.capacity_targets(documents.read_documents(spark, target, "capacity")).collect()
    assert [(row.technology, row.capacity_mw) for row in targets] == [("Batteries", 7.0)]


def test_documents_are_compressed(spark, sf0001):
    target = tempfile.mkdtemp(prefix="gridlens-documents-")
    tables = Tables(spark, sf0001)
    documents.write_documents(tables.feed_files, "regional", tables.regional_feed, target)
    names = [name for _, _, files in os.walk(target) for name in files if name.startswith("part-")]
    assert names and all(name.endswith(".txt.gz") for name in names)
