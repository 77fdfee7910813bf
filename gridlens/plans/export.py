"""JSON record export: fixed sort order, floats at four places, midnight-only times as dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.sources.windows import new_load_id

FLOAT_PLACES = 4
EXPORTS = "export_id string, name string, path string, rows bigint"


def _midnight_columns(df: DataFrame) -> list[str]:
    """Timestamp columns whose every value falls on midnight (one small aggregate)."""
    ts_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    if not ts_cols:
        return []
    agg = df.agg(*[
        F.coalesce(F.bool_and(F.date_format(c, "HH:mm:ss") == "00:00:00"), F.lit(False)).alias(c) for c in ts_cols
    ]).first()
    return [c for c in ts_cols if agg[c]]


def json_ready(df: DataFrame) -> DataFrame:
    """Round floats to four places; write all-midnight timestamps as dates, others as ISO text."""
    midnight = set(_midnight_columns(df))
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.round(c.cast("double"), FLOAT_PLACES)
        elif f.name in midnight:
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_json_records(df: DataFrame, path: str, order: list[str]) -> tuple[str, int]:
    """Write ``df`` as JSON records sorted by ``order`` (NULL fields kept); returns (path, rows).

    A global sort range-partitions the rows, so the part files are in order and
    no single task holds the whole mart. The rows are counted as they are written.
    """
    out = json_ready(df)
    if order:
        out = out.orderBy(*order)
    written = Observation()
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path, written.get["rows"]


def write_export(spark: SparkSession, path: str, outputs: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Write all ``outputs`` (name: rows and their order) as one export below ``path``; returns its list of files.

    Each export has a folder of its own and counts once its list is added to
    ``path/exports``, after everything else is written. One that stops half-way
    leaves the last complete export as it was.
    """
    export_id = new_load_id()
    listing = []
    for name, (df, order) in outputs.items():
        place, rows = write_json_records(df, f"{path}/{export_id}/{name}", order)
        listing.append((export_id, name, place, rows))
    spark.createDataFrame(listing, EXPORTS).coalesce(1).write.mode("append").parquet(f"{path}/exports")
    return last_export(spark, path)


def last_export(spark: SparkSession, path: str) -> DataFrame:
    """``name``, ``path`` and ``rows`` of each output of the last complete export below ``path``."""
    exports = spark.read.schema(EXPORTS).parquet(f"{path}/exports")
    newest = exports.agg(F.max("export_id")).first()[0]
    return exports.where(F.col("export_id") == newest).select("name", "path", "rows")
