"""Row-count gates over warehouse tables and marts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyTableError(ValueError):
    """A gated table has no rows."""


def row_counts(tables: dict[str, DataFrame], name_column: str = "table_name") -> DataFrame:
    """One row per table, in the given order: name and ``count(*)``.

    Each count is a global aggregate (partial counts per task, one final
    row); the per-table rows are combined with ``unionByName`` into a single
    job.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias(name_column), F.lit(i).alias("_order"), "row_count")
             for i, (name, df) in enumerate(tables.items())]
    return reduce(DataFrame.unionByName, parts).coalesce(1).orderBy("_order").drop("_order")


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, passed)`` with ``passed = row_count > 0``."""
    return row_counts(tables).withColumn("passed", F.col("row_count") > 0)


def check_not_empty(report: DataFrame) -> None:
    """Raise ``EmptyTableError`` naming the first table of a report with no rows.

    ``report`` is the small output of ``quality_report`` (one row per table).
    """
    for row in report.collect():
        if not row["passed"]:
            raise EmptyTableError(f"Data quality check failed: {row['table_name']} has no rows")
