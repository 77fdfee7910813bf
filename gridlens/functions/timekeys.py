"""London wall-time keys for UTC periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONDON = "Europe/London"


def add_local_time_keys(
    df: DataFrame,
    utc_col: str = "period_start_utc",
    tz: str = LONDON,
    keep_local: bool = True,
) -> DataFrame:
    """Add ``period_start_uk``, ``date_key`` (yyyymmdd) and ``half_hour`` from a UTC column.

    ``half_hour`` is hour * 2 + minute div 30 of the local wall time. Clock-change
    days have 46 or 50 periods, so (date_key, half_hour) is not unique.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col(utc_col))
    out = df.withColumn("period_start_uk", local)
    out = out.withColumn(
        "date_key",
        (
            F.year("period_start_uk") * 10000
            + F.month("period_start_uk") * 100
            + F.dayofmonth("period_start_uk")
        ).cast("int"),
    ).withColumn(
        "half_hour",
        (F.hour("period_start_uk") * 2 + F.floor(F.minute("period_start_uk") / 30)).cast("tinyint"),
    )
    return out if keep_local else out.drop("period_start_uk")
