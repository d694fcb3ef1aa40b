"""Helpers that the operators share: intermediate tables and the held-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage: later steps survive the loss of an executor without
    computing ``df`` anew, and every use of the table sees the same rows.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *results: Column) -> DataFrame:
    """All columns of ``df`` as the struct ``document``, followed by ``results``."""
    return df.select(F.struct("*").alias("document"), *results)


def held_out(id_column: Column) -> Column:
    """True for the fifth of the rows that no model may learn from."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """The ``rows`` rows of ``df`` with the smallest id hashes (all, if fewer).

    The cut-off is found from the ids alone, so other columns are read only for
    the sampled rows and never sorted.
    """
    order = F.xxhash64(F.col(id_col), F.lit("sample"))
    cut = df.select(order.alias("h")).orderBy("h").limit(rows).agg(F.max("h")).first()[0]
    return df.where(order <= F.lit(cut)) if cut is not None else df.limit(0)
