"""Splitting the wide review feed into entity rows.

Each wide row carries one review with its user, book and author attributes.
The split is four projections with no deduplication; the author id becomes
the book's ``authors`` value and the one shared ``average_rating`` serves
both the book and the author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import AUTHORS, BOOKS, RAW_REVIEWS, USERS


def split_reviews(wide: DataFrame) -> DataFrame:
    return wide.select(*RAW_REVIEWS.fieldNames())


def split_users(wide: DataFrame) -> DataFrame:
    return wide.select(*USERS.fieldNames())


def split_books(wide: DataFrame) -> DataFrame:
    return wide.select(*[F.col("author_id").alias("authors") if c == "authors" else F.col(c)
                         for c in BOOKS.fieldNames()])


def split_authors(wide: DataFrame) -> DataFrame:
    return wide.select(*AUTHORS.fieldNames())


def split_entities(wide: DataFrame) -> dict[str, DataFrame]:
    """The four entity projections of the wide feed, keyed by entity."""
    return {"reviews": split_reviews(wide), "users": split_users(wide),
            "books": split_books(wide), "authors": split_authors(wide)}
