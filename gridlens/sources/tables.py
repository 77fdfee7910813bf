"""Typed scans of the tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlens.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root`` (one Parquet dataset per table)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under ``root``; each attribute is a fresh scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
