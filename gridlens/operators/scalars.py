"""Attaching one-row results (a table's latest period, fitted scales) to other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (an ungrouped aggregate) to every row of ``df``.

    ``one_row`` must come from an aggregate without grouping keys, so it has
    exactly one row; it is broadcast and the join never multiplies rows.
    """
    return df.crossJoin(F.broadcast(one_row))
