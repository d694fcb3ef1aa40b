"""Row filters of the marts and the recommender."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal (wall clock, no zone), folded at plan time."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def filter_open_interval(df: DataFrame, column: str, start, end) -> DataFrame:
    """Keep ``start < column < end``; both bounds excluded, null dropped.

    Written as two comparisons so the Parquet scan receives both as pushed
    filters.
    """
    c = F.col(column)
    return df.where((c > ts_literal(start)) & (c < ts_literal(end)))


def filter_above(df: DataFrame, floors: dict[str, float]) -> DataFrame:
    """Conjunction of strict thresholds ``column > floor``; null fails."""
    cond = F.lit(True)
    for column, floor in floors.items():
        cond = cond & (F.col(column) > F.lit(floor))
    return df.where(cond)
