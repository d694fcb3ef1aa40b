"""Reports over the processed tables: volumes, per-user and per-book profiles,
rating consistency and approximate dashboards.

All are grouped aggregates planned with partial aggregation before the
shuffle, so a hot book or user costs one partial row per task, not one task
holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.filters import filter_open_interval
from shelfwise.operators.ranking import Dimension, enrich_top_k, top_k
from shelfwise.plans.marts import WINDOW_END, WINDOW_START, TOP_K
from shelfwise.plans.transforms import (processed_for_keys, processed_reviews_since,
                                        PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL,
                                        PROCESSED_REVIEWS_SQL, PROCESSED_USERS_SQL, processed)
from shelfwise.schemas import VERSION_COLUMN


def daily_review_volume(reviews: DataFrame) -> DataFrame:
    """Per calendar day of creation: rows, distinct reviews and mean rating."""
    return (reviews.where(F.col(VERSION_COLUMN).isNotNull())
            .groupBy(F.to_date(VERSION_COLUMN).alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("review_id").alias("distinct_reviews"),
                 F.avg("review_rating").alias("mean_rating")))


def top_reviewers(reviews: DataFrame, users: Dimension, start=WINDOW_START, end=WINDOW_END,
                  k: int = TOP_K) -> DataFrame:
    """The k users with the most reviews created in the window, with names."""
    counts = (filter_open_interval(reviews, VERSION_COLUMN, start, end)
              .groupBy("user_id").agg(F.count("review_id").alias("review_count")))
    return enrich_top_k(top_k(counts, "review_count", "user_id", k), users, "user_id",
                        ["user_name"])


def user_review_summary(reviews: DataFrame) -> DataFrame:
    """Per user: rows, distinct books, mean rating, spoilers, first and last review."""
    return (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("book_id").alias("distinct_books"),
        F.avg("review_rating").alias("mean_rating"),
        F.count_if(F.col("spoiler_flag")).alias("spoiler_reviews"),
        F.min(VERSION_COLUMN).alias("first_review_at"),
        F.max(VERSION_COLUMN).alias("last_review_at")))


def book_review_stats(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Per book: review statistics, with the title of every processed book row.

    The statistics are aggregated first (one row per book), then joined to
    the book rows, so the join never sees the raw review rows.
    """
    stats = (reviews.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_rating").alias("rated"),
        F.avg("review_rating").alias("mean_rating"),
        F.min("review_rating").alias("min_rating"),
        F.max("review_rating").alias("max_rating"),
        F.sum(F.col("review_votes").cast("long")).alias("total_votes")))
    titles = books.select("book_id", "title")
    return (stats.join(titles, on="book_id", how="left")
            .select("book_id", "title", "reviews", "rated", "mean_rating", "min_rating",
                    "max_rating", "total_votes"))


def spoiler_share_by_book(reviews: DataFrame) -> DataFrame:
    """Per book: flagged rows, spoiler rows and their share."""
    out = (reviews.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count("spoiler_flag").alias("flagged"),
        F.count_if(F.col("spoiler_flag")).alias("spoilers")))
    return out.withColumn("spoiler_share", F.when(
        F.col("flagged") > 0, F.col("spoilers") / F.col("flagged")))


def rating_consistency(reviews: DataFrame, dim: DataFrame, key: str,
                       review_key: str | None = None) -> DataFrame:
    """Stored average rating of each dimension row against its reviews' mean."""
    review_key = review_key or key
    means = (reviews.where(F.col("review_rating").isNotNull()).groupBy(review_key).agg(
        F.avg("review_rating").alias("review_mean"),
        F.count(F.lit(1)).alias("rated_reviews"))
        .withColumnRenamed(review_key, key))
    return (dim.select(key, F.col("average_rating").alias("stored_rating"))
            .join(means, on=key, how="inner")
            .select(key, "stored_rating", "review_mean", "rated_reviews",
                    (F.col("review_mean") - F.col("stored_rating")).alias("difference")))


def review_count_per_author(reviews: DataFrame) -> DataFrame:
    """Per author (null one group): rows with a review id, and distinct review ids."""
    return reviews.groupBy("author_id").agg(
        F.count("review_id").alias("review_count"),
        F.count_distinct("review_id").alias("distinct_reviews"))


def mean_rating_per_book(reviews: DataFrame) -> DataFrame:
    """Per book (null one group): rated rows and the plain mean rating."""
    return reviews.groupBy("book_id").agg(
        F.count("review_rating").alias("rated"),
        F.avg("review_rating").alias("average_review_rating"))


def approx_distinct_reviewers_per_book(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per book: HyperLogLog++ estimate of distinct reviewers (relative sd ``rsd``).

    The sketch is built per task and merged, so memory per book is fixed by
    ``rsd`` however many rows the book has.
    """
    return (reviews.where(F.col("book_id").isNotNull()).groupBy("book_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("reviewers")))


def approx_rating_quantiles_per_author(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per author: rated count and approximate median and 90th percentile.

    ``percentile_approx`` returns actual ratings whose rank error is at most
    ``1 / accuracy`` of the author's count; its summaries merge across tasks.
    """
    q = F.percentile_approx("review_rating", [0.5, 0.9], accuracy)
    return (reviews.where(F.col("author_id").isNotNull() & F.col("review_rating").isNotNull())
            .groupBy("author_id").agg(F.count(F.lit(1)).alias("rated"), q.alias("_q"))
            .select("author_id", "rated", F.col("_q")[0].alias("median_rating"),
                    F.col("_q")[1].alias("p90_rating")))


def filter_review_window(reviews: DataFrame, start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Reviews created strictly inside the window, both bounds excluded."""
    return (filter_open_interval(reviews, VERSION_COLUMN, start, end)
            .select("review_id", "author_id", "book_id", "review_rating", VERSION_COLUMN))


def author_catalogue_size(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Per processed author: distinct processed books naming them and the mean
    stored rating of those book rows (authors without books get 0 and null)."""
    per_author = (books.where(F.col("authors").isNotNull()).groupBy("authors").agg(
        F.count_distinct("book_id").alias("books"),
        F.avg("average_rating").alias("mean_book_rating"))
        .withColumnRenamed("authors", "author_id"))
    return (authors.select("author_id", "name").join(per_author, "author_id", "left")
            .select("author_id", "name", F.coalesce("books", F.lit(0)).alias("books"),
                    "mean_book_rating"))


def weekly_top_books(reviews: DataFrame, books: DataFrame, k: int = TOP_K) -> DataFrame:
    """The book review-count leaderboard for every ISO week (Monday start).

    As the monthly author backfill: both week bounds are excluded, ties go to
    the smaller book id (null last), and the book join comes after the cut.
    """
    from pyspark.sql import Window
    week_start = F.date_trunc("week", F.col(VERSION_COLUMN))
    facts = (reviews.where(F.col(VERSION_COLUMN).isNotNull()
                           & (F.col(VERSION_COLUMN) != week_start))
             .select(F.to_date(week_start).alias("week"), "book_id", "review_id"))
    counts = facts.groupBy("week", "book_id").agg(F.count("review_id").alias("review_count"))
    w = Window.partitionBy("week").orderBy(F.desc("review_count"), F.asc_nulls_last("book_id"))
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return (top.join(books.select("book_id", "title"), on="book_id", how="inner")
            .select("week", "book_id", "review_count", "title"))


# -- jobs ----------------------------------------------------------------------

def daily_review_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation day: processed review rows, distinct reviews and mean rating."""
    return daily_review_volume(processed(spark, source_dir, "reviews"))


def top_reviewers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten users with the most processed reviews in the window, with names."""
    return top_reviewers(processed_reviews_since(spark, source_dir, WINDOW_START),
                         processed_for_keys(spark, source_dir, "users"))


def user_review_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity profile of every reviewer over all processed reviews."""
    return user_review_summary(processed(spark, source_dir, "reviews"))


def book_review_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review statistics of every reviewed book, with its title."""
    return book_review_stats(processed(spark, source_dir, "reviews"),
                             processed(spark, source_dir, "books"))


def spoiler_share_by_book_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each book's processed reviews flagged as spoilers."""
    return spoiler_share_by_book(processed(spark, source_dir, "reviews"))


def book_rating_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each book's stored rating against its processed reviews' mean."""
    return rating_consistency(processed(spark, source_dir, "reviews"),
                              processed(spark, source_dir, "books"), "book_id")


def author_rating_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each author's stored rating against their processed reviews' mean."""
    return rating_consistency(processed(spark, source_dir, "reviews"),
                              processed(spark, source_dir, "authors"), "author_id")


def review_count_per_author_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews per author over all time (null author is a group)."""
    return review_count_per_author(processed(spark, source_dir, "reviews"))


def mean_rating_per_book_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain mean processed rating per book (null book is a group)."""
    return mean_rating_per_book(processed(spark, source_dir, "reviews"))


def approx_distinct_reviewers_per_book_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct reviewers per book for dashboards."""
    return approx_distinct_reviewers_per_book(processed(spark, source_dir, "reviews"))


def approx_rating_quantiles_per_author_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile rating per author."""
    return approx_rating_quantiles_per_author(processed(spark, source_dir, "reviews"))


def filter_review_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews created strictly inside the daily run's window."""
    return filter_review_window(processed_reviews_since(spark, source_dir, WINDOW_START))


def author_catalogue_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct processed books per author and their mean stored rating."""
    return author_catalogue_size(processed(spark, source_dir, "books"),
                                 processed(spark, source_dir, "authors"))


def weekly_top_books_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The book review-count leaderboard of every ISO week."""
    return weekly_top_books(processed(spark, source_dir, "reviews"),
                            processed(spark, source_dir, "books"))


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --
R = PROCESSED_REVIEWS_SQL

DAILY_REVIEW_VOLUME_SQL = (
    "SELECT CAST(record_create_timestamp AS DATE) AS day, count(*) AS reviews, "
    "count(DISTINCT review_id) AS distinct_reviews, avg(review_rating) AS mean_rating "
    f"FROM {R} r GROUP BY 1")

TOP_REVIEWERS_SQL = (
    "SELECT t.user_id, t.review_count, u.user_name FROM (SELECT user_id, count(review_id) "
    f"AS review_count FROM {R} r WHERE record_create_timestamp > TIMESTAMP '{WINDOW_START}' "
    f"AND record_create_timestamp < TIMESTAMP '{WINDOW_END}' GROUP BY 1 "
    f"ORDER BY review_count DESC, user_id ASC NULLS LAST LIMIT {TOP_K}) t "
    f"JOIN {PROCESSED_USERS_SQL} u ON u.user_id = t.user_id")

USER_REVIEW_SUMMARY_SQL = (
    "SELECT user_id, count(*) AS reviews, count(DISTINCT book_id) AS distinct_books, "
    "avg(review_rating) AS mean_rating, count(*) FILTER (WHERE spoiler_flag) AS spoiler_reviews, "
    "min(record_create_timestamp) AS first_review_at, max(record_create_timestamp) AS "
    f"last_review_at FROM {R} r WHERE user_id IS NOT NULL GROUP BY 1")

BOOK_REVIEW_STATS_SQL = (
    "SELECT s.book_id, b.title, s.reviews, s.rated, s.mean_rating, s.min_rating, s.max_rating, "
    "s.total_votes FROM (SELECT book_id, count(*) AS reviews, count(review_rating) AS rated, "
    "avg(review_rating) AS mean_rating, min(review_rating) AS min_rating, max(review_rating) AS "
    f"max_rating, CAST(sum(review_votes) AS BIGINT) AS total_votes FROM {R} r "
    f"WHERE book_id IS NOT NULL GROUP BY 1) s LEFT JOIN {PROCESSED_BOOKS_SQL} b "
    "ON b.book_id = s.book_id")

SPOILER_SHARE_BY_BOOK_SQL = (
    "SELECT book_id, count(spoiler_flag) AS flagged, count(*) FILTER (WHERE spoiler_flag) AS "
    "spoilers, CASE WHEN count(spoiler_flag) > 0 THEN (count(*) FILTER (WHERE spoiler_flag)) "
    f"/ count(spoiler_flag) END AS spoiler_share FROM {R} r WHERE book_id IS NOT NULL GROUP BY 1")


def _consistency_sql(dim_sql: str, key: str) -> str:
    return (f"SELECT d.{key}, d.average_rating AS stored_rating, m.review_mean, m.rated_reviews, "
            "m.review_mean - d.average_rating AS difference FROM "
            f"{dim_sql} d JOIN (SELECT {key}, avg(review_rating) AS review_mean, count(*) AS "
            f"rated_reviews FROM {R} r WHERE review_rating IS NOT NULL GROUP BY 1) m "
            f"ON d.{key} = m.{key}")


BOOK_RATING_CONSISTENCY_SQL = _consistency_sql(PROCESSED_BOOKS_SQL, "book_id")
AUTHOR_RATING_CONSISTENCY_SQL = _consistency_sql(PROCESSED_AUTHORS_SQL, "author_id")

REVIEW_COUNT_PER_AUTHOR_SQL = (
    "SELECT author_id, count(review_id) AS review_count, count(DISTINCT review_id) AS "
    f"distinct_reviews FROM {R} r GROUP BY 1")

MEAN_RATING_PER_BOOK_SQL = (
    "SELECT book_id, count(review_rating) AS rated, avg(review_rating) AS average_review_rating "
    f"FROM {R} r GROUP BY 1")

FILTER_REVIEW_WINDOW_SQL = (
    "SELECT review_id, author_id, book_id, review_rating, record_create_timestamp "
    f"FROM {R} r WHERE record_create_timestamp > TIMESTAMP '{WINDOW_START}' "
    f"AND record_create_timestamp < TIMESTAMP '{WINDOW_END}'")

# Exact distinct counts; the approximate job must stay within its error bound of these.
EXACT_DISTINCT_REVIEWERS_PER_BOOK_SQL = (
    "SELECT book_id, count(DISTINCT user_id) AS reviewers "
    f"FROM {R} r WHERE book_id IS NOT NULL GROUP BY 1")

AUTHOR_CATALOGUE_SIZE_SQL = (
    "SELECT a.author_id, a.name, coalesce(b.books, 0) AS books, b.mean_book_rating FROM "
    f"{PROCESSED_AUTHORS_SQL} a LEFT JOIN (SELECT authors, count(DISTINCT book_id) AS books, "
    f"avg(average_rating) AS mean_book_rating FROM {PROCESSED_BOOKS_SQL} x "
    "WHERE authors IS NOT NULL GROUP BY 1) b ON a.author_id = b.authors")

WEEKLY_TOP_BOOKS_BACKFILL_SQL = (
    "SELECT t.week, t.book_id, t.review_count, b.title FROM ("
    "SELECT *, row_number() OVER (PARTITION BY week ORDER BY review_count DESC, "
    "book_id ASC NULLS LAST) AS rk FROM ("
    "SELECT CAST(date_trunc('week', record_create_timestamp) AS DATE) AS week, book_id, "
    f"count(review_id) AS review_count FROM {R} r "
    "WHERE record_create_timestamp <> date_trunc('week', record_create_timestamp) "
    f"GROUP BY 1, 2)) t JOIN {PROCESSED_BOOKS_SQL} b ON b.book_id = t.book_id "
    f"WHERE t.rk <= {TOP_K}")
