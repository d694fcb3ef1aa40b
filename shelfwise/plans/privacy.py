"""Erasing users on request, with everything they wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import row_counts
from shelfwise.plans.transforms import processed
from shelfwise.session import source_table
from shelfwise.sources.tables import Warehouse, stored


def user_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every table that holds rows of users: the landed ones, and the warehouse's reviews and users.

    The warehouse tables are made before anything is erased, so that no older version of a
    review takes the place of an erased one.
    """
    landed = {name: source_table(spark, source_dir, name) for name in ("review_versions", "user_versions", "wide_records")}
    return landed | {name: processed(spark, source_dir, name) for name in ("reviews", "users")}


def erase_users(tables: dict[str, DataFrame], requests: DataFrame, store: Warehouse) -> DataFrame:
    """Store ``tables`` without the rows of the users in ``requests``; returns the row counts of each.

    All tables and ``requests`` have a column ``user_id``; rows without a user stay.  Only
    rows that stay are ever written.  ``store`` keeps earlier versions of its tables, which would
    still hold the erased rows, so it must not have any of these tables yet.  Once the new
    store is in use, the owner of the old one removes it.
    """
    known = [name for name in tables if store.exists(name)]
    if known:
        raise ValueError(f"{store.root} keeps earlier versions of {', '.join(known)}, with the rows to erase")
    users = stored(requests.where("user_id IS NOT NULL").select("user_id").distinct(), "users-to-erase")
    for name, rows in tables.items():
        store.replace(name, rows.join(users, "user_id", "left_anti").select(*rows.columns))
    before = row_counts(tables).withColumnRenamed("row_count", "rows_before")
    left = row_counts({name: store.read(name) for name in tables}).withColumnRenamed("row_count", "rows_left")
    return before.join(left, "table_name").select(
        "table_name", "rows_before", (F.col("rows_before") - F.col("rows_left")).alias("rows_erased"), "rows_left")
