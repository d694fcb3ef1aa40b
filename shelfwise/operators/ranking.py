"""Top-k leaderboards and their intersections.

A leaderboard groups rows by a key, ranks the groups by a metric, keeps the
top k and only then joins the dimension: a key without a dimension row keeps
its place (and drops out), so the list may hold fewer than k rows, and
repeated dimension rows multiply.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension table, or a function that gives its rows for a small table of keys.
Dimension = DataFrame | Callable[[DataFrame], DataFrame]


def count_by_key(df: DataFrame, key: str, column: str, name: str = "review_count") -> DataFrame:
    """Rows with non-null ``column`` per key (null key is one group); not distinct."""
    return df.groupBy(key).agg(F.count(column).alias(name))


def mean_by_key(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Plain mean of non-null ``column`` per key; no minimum count."""
    return df.groupBy(key).agg(F.avg(column).alias(name))


def top_k(df: DataFrame, metric: str, key: str, k: int = 10) -> DataFrame:
    """The k rows with the highest ``metric``, ties by key ascending, nulls last.

    Planned as a take-ordered: each task keeps its own k best rows and one
    final task merges them, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(F.desc_nulls_last(metric), F.asc_nulls_last(key)).limit(k)


def enrich_top_k(top: DataFrame, dim: Dimension, key: str,
                 dim_columns: list[str]) -> DataFrame:
    """Inner join of a top-k list to its dimension, after the cut.

    The list has at most k rows, a size known before the join, so it is
    broadcast and the dimension is scanned once without a shuffle.  A dimension
    given as a function is asked only for the keys on the list.
    """
    if callable(dim):
        dim = dim(top.select(key))
    return (dim.select(key, *dim_columns)
            .join(F.broadcast(top), on=key, how="inner")
            .select(*top.columns, *dim_columns))


def leaderboard(facts: DataFrame, dim: Dimension, key: str, metric: str,
                aggregate, dim_columns: list[str], k: int = 10) -> DataFrame:
    """Group ``facts`` by key, keep the top k by ``metric`` and join ``dim``."""
    ranked = facts.groupBy(key).agg(aggregate.alias(metric))
    return enrich_top_k(top_k(ranked, metric, key, k), dim, key, dim_columns)


def join_leaderboards(by_rating: DataFrame, by_count: DataFrame, key: str,
                      count_column: str = "review_count") -> DataFrame:
    """Keys on both lists; one row per pair of list rows with the same key.

    Attributes come from the rating list; the count comes from the count list.
    Both inputs are small top-k lists (written marts), so Spark's own size
    check picks a broadcast join; nothing is forced, since repeated dimension
    rows give the lists no fixed row bound.
    """
    counts = by_count.select(key, count_column)
    return by_rating.join(counts, on=key, how="inner")


def order_by_metric(df: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort a (small) list ascending by metric, then key, before it is written."""
    return df.orderBy(F.asc_nulls_last(metric), F.asc_nulls_last(key))
