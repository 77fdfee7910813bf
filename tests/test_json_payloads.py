"""Whole-file JSON payloads are parsed with the declared nested schema."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from gridlens.sources.payloads import read_json_payloads


def test_json_documents_parse_with_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="gridlens-json-")
    # Made-up regional payload with an undeclared field and a missing one.
    doc = {"data": [{"from": "2026-01-01T00:00Z", "extra": 1,
                     "regions": [{"regionid": 1, "intensity": {"forecast": 80, "index": "low"},
                                  "generationmix": [{"fuel": "wind", "perc": 40.0}]},
                                 {"regionid": 2, "generationmix": []}]}]}
    with open(os.path.join(folder, "1.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    rows = read_json_payloads(spark, folder)
    flat = rows.select("file_path", F.explode("doc.data").alias("d")).select(
        "file_path", F.col("d.from").alias("period_from"), F.explode("d.regions").alias("r")
    )
    got = {(r.r.regionid, r.r.intensity.forecast if r.r.intensity else None) for r in flat.collect()}
    assert got == {(1, 80), (2, None)}
    assert flat.first().file_path.endswith("1.json")
