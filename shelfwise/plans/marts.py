"""The analytics marts: top-10 leaderboards, their intersections, the recommender.

Marts read the processed (warehouse) reviews, authors and books.  A window
keeps reviews created strictly inside ``(start, end)``: a review exactly at a
bound is left out.  Each list ranks groups (a null key is its own group and
ranks last on ties), keeps the top ``k`` and joins the dimension only after
the cut.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.filters import filter_above, filter_open_interval
from shelfwise.operators.quality import check_not_empty, quality_report, row_counts
from shelfwise.operators.ranking import Dimension, join_leaderboards, leaderboard, order_by_metric
from shelfwise.operators.versions import row_digest, version_as_of
from shelfwise.plans.transforms import processed, processed_for_keys, processed_reviews_since, read_versions
from shelfwise.schemas import AUTHOR_MART_COLUMNS, BOOK_MART_COLUMNS, SPECS, VERSION_COLUMN
from shelfwise.session import run_dir, tables_root
from shelfwise.sources.tables import Warehouse

# The daily run's default window, bounds excluded.
WINDOW_START = "2024-05-01 00:00:00"
WINDOW_END = "2024-05-31 00:00:00"
TOP_K = 10


def _window(reviews: DataFrame, start, end) -> DataFrame:
    return filter_open_interval(reviews, VERSION_COLUMN, start, end)


def popular_authors_review_count(reviews: DataFrame, authors: Dimension,
                                 start=WINDOW_START, end=WINDOW_END, k: int = TOP_K) -> DataFrame:
    """The k most reviewed authors in the window, with their attributes."""
    facts = _window(reviews, start, end).select("author_id", "review_id")
    return leaderboard(facts, authors, "author_id", "review_count",
                       F.count("review_id"), AUTHOR_MART_COLUMNS, k)


def popular_authors_average_rating(reviews: DataFrame, authors: Dimension,
                                   start=WINDOW_START, end=WINDOW_END,
                                   k: int = TOP_K) -> DataFrame:
    """The k authors with the best mean review rating in the window."""
    facts = _window(reviews, start, end).select("author_id", "review_rating")
    return leaderboard(facts, authors, "author_id", "average_review_rating",
                       F.avg("review_rating"), AUTHOR_MART_COLUMNS, k)


def popular_books_review_count(reviews: DataFrame, books: Dimension,
                               start=WINDOW_START, end=WINDOW_END, k: int = TOP_K) -> DataFrame:
    """The k most reviewed books in the window, with their attributes."""
    facts = _window(reviews, start, end).select("book_id", "review_id")
    return leaderboard(facts, books, "book_id", "review_count",
                       F.count("review_id"), BOOK_MART_COLUMNS, k)


def popular_books_average_rating(reviews: DataFrame, books: Dimension,
                                 start=WINDOW_START, end=WINDOW_END, k: int = TOP_K) -> DataFrame:
    """The k books with the best mean review rating in the window."""
    facts = _window(reviews, start, end).select("book_id", "review_rating")
    return leaderboard(facts, books, "book_id", "average_reviews_rating",
                       F.avg("review_rating"), BOOK_MART_COLUMNS, k)


def best_authors(by_rating: DataFrame, by_count: DataFrame) -> DataFrame:
    """Authors on both lists; may be empty, always with every column."""
    return (join_leaderboards(by_rating, by_count, "author_id")
            .select("author_id", "review_count", "average_review_rating", *AUTHOR_MART_COLUMNS))


def best_books(by_rating: DataFrame, by_count: DataFrame, exact_mean: bool = False) -> DataFrame:
    """Books on both lists.

    The mean rating is stored as a whole number, rounded half to even
    (4.6 -> 5, 2.5 -> 2, 3.5 -> 4), unless ``exact_mean`` keeps the double.
    """
    joined = join_leaderboards(by_rating, by_count, "book_id")
    rating = F.col("average_reviews_rating")
    if not exact_mean:
        rating = F.bround(rating, 0).cast("long")
    return joined.select("book_id", rating.alias("average_reviews_rating"), "review_count",
                         *BOOK_MART_COLUMNS)


def recommend_books(books: DataFrame, authors: DataFrame, min_book: float = 3.5,
                    min_author: float = 3.5) -> DataFrame:
    """Books whose stored rating and whose author's stored rating both exceed
    the floors (strictly; null fails).  Unordered and not per user.

    Both sides are filtered before the join, so only qualifying rows shuffle.
    """
    good_books = filter_above(books, {"average_rating": min_book}).select(
        "title", "authors", F.col("average_rating").alias("average_rating_book"),
        F.col("ratings_count").alias("ratings_count_book"))
    good_authors = filter_above(authors, {"average_rating": min_author}).select(
        F.col("author_id").alias("authors"), F.col("name").alias("author"),
        F.col("average_rating").alias("average_rating_author"))
    return (good_books.join(good_authors, on="authors", how="inner")
            .select("title", "author", "average_rating_author", "average_rating_book",
                    "ratings_count_book"))


def monthly_top_authors(reviews: DataFrame, authors: DataFrame, k: int = TOP_K) -> DataFrame:
    """The author review-count leaderboard for every calendar month.

    Each month's window excludes both of its bounds, so a review exactly at
    midnight on the 1st belongs to no month.  Counts are a partial aggregate
    per (month, author); the top k per month come from a row-number window
    that Spark limits map side before the shuffle.
    """
    month_start = F.date_trunc("month", F.col(VERSION_COLUMN))
    facts = (reviews.where(F.col(VERSION_COLUMN).isNotNull()
                           & (F.col(VERSION_COLUMN) != month_start))
             .select(F.to_date(month_start).alias("month"), "author_id", "review_id"))
    counts = facts.groupBy("month", "author_id").agg(F.count("review_id").alias("review_count"))
    w = Window.partitionBy("month").orderBy(F.desc("review_count"), F.asc_nulls_last("author_id"))
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return (top.join(authors.select("author_id", "name"), on="author_id", how="inner")
            .select("month", "author_id", "review_count", "name"))


def backfill_months(marts: Warehouse, name: str, months: DataFrame) -> None:
    """Write ``months`` (column ``month``) into the mart ``name``.

    Months that ``months`` has rows for are replaced, all others stay.
    """
    if marts.exists(name):
        path = f"{run_dir(marts.spark, name)}/months"
        months.write.parquet(path)
        months = marts.spark.read.parquet(path)
        others = marts.read(name).join(months.select("month").distinct(), on="month", how="left_anti")
        months = months.unionByName(others)
    marts.replace(name, months, partition_by=["month"])


# -- the daily analytics run ----------------------------------------------------

AUTHOR_LISTS = ("popular_authors_review_count", "popular_authors_average_rating")
BOOK_LISTS = ("popular_books_review_count", "popular_books_average_rating")
MART_ORDER = ("popular_authors_review_count", "popular_authors_average_rating", "best_authors",
              "popular_books_review_count", "popular_books_average_rating", "best_books")


def refresh_marts(tables: Warehouse | dict[str, DataFrame], marts: Warehouse, start=WINDOW_START, end=WINDOW_END,
                  mode: str = "overwrite", k: int = TOP_K) -> DataFrame:
    """Gate the warehouse, build and write the six marts, gate the four lists.

    ``tables`` is the warehouse, or its tables by name.  Raises ``EmptyTableError``
    naming the first empty warehouse table (authors, reviews, books, and users where
    there is such a table) or the first empty top-k list; a missing table counts as
    empty.  Book lists are stored with their lowest metric first.  The
    two intersections come from the lists written in this run (read back), so
    they never see stale or missing lists and the lists are not recomputed.
    ``mode`` is ``overwrite`` (a rerun gives the same marts) or ``append``.
    Returns ``(mart, row_count)`` per mart.
    """
    if isinstance(tables, Warehouse):
        tables = {n: tables.read_or_empty(n, SPECS[n].schema) for n in SPECS if n != "users" or tables.exists(n)}
    check_not_empty(quality_report(tables))
    reviews, authors, books = tables["reviews"], tables["authors"], tables["books"]
    write = marts.replace if mode == "overwrite" else marts.append
    builders = {
        "popular_authors_review_count": lambda: popular_authors_review_count(
            reviews, authors, start, end, k),
        "popular_authors_average_rating": lambda: popular_authors_average_rating(
            reviews, authors, start, end, k),
        "popular_books_review_count": lambda: order_by_metric(popular_books_review_count(
            reviews, books, start, end, k), "review_count", "book_id"),
        "popular_books_average_rating": lambda: order_by_metric(popular_books_average_rating(
            reviews, books, start, end, k), "average_reviews_rating", "book_id"),
    }
    run_lists = {}
    for name, build in builders.items():
        if mode == "overwrite":
            marts.replace(name, build())
            run_lists[name] = marts.read(name)
        else:
            # The appended mart also holds earlier runs: keep this run's list apart.
            run_path = f"{marts.root}/_runs/{uuid.uuid4().hex}/{name}"
            build().write.parquet(run_path)
            run_lists[name] = marts.spark.read.parquet(run_path)
            marts.append(name, run_lists[name])
    write("best_authors", best_authors(run_lists["popular_authors_average_rating"],
                                       run_lists["popular_authors_review_count"]))
    write("best_books", best_books(run_lists["popular_books_average_rating"],
                                   run_lists["popular_books_review_count"]))
    check_not_empty(quality_report({n: run_lists[n] for n in AUTHOR_LISTS + BOOK_LISTS}))
    return row_counts({n: marts.read(n) for n in MART_ORDER}, name_column="mart")


# -- jobs ----------------------------------------------------------------------

def _mart_job(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    marts = Warehouse(spark, f"{tables_root(spark, name)}/marts")
    marts.replace(name, build())
    return marts.read(name)


def popular_authors_review_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the top-10 authors by review count in the window."""
    return _mart_job(spark, source_dir, "popular_authors_review_count",
                     lambda: popular_authors_review_count(
                         processed_reviews_since(spark, source_dir, WINDOW_START),
                         processed_for_keys(spark, source_dir, "authors")))


def popular_authors_average_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the top-10 authors by mean rating in the window."""
    return _mart_job(spark, source_dir, "popular_authors_average_rating",
                     lambda: popular_authors_average_rating(
                         processed_reviews_since(spark, source_dir, WINDOW_START),
                         processed_for_keys(spark, source_dir, "authors")))


def popular_books_review_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the top-10 books by review count in the window."""
    return _mart_job(spark, source_dir, "popular_books_review_count",
                     lambda: popular_books_review_count(
                         processed_reviews_since(spark, source_dir, WINDOW_START),
                         processed_for_keys(spark, source_dir, "books")))


def popular_books_average_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the top-10 books by mean rating in the window."""
    return _mart_job(spark, source_dir, "popular_books_average_rating",
                     lambda: popular_books_average_rating(
                         processed_reviews_since(spark, source_dir, WINDOW_START),
                         processed_for_keys(spark, source_dir, "books")))


def _both_lists(spark, source_dir, dim_entity, by_rating, by_count):
    reviews = processed_reviews_since(spark, source_dir, WINDOW_START)
    dim = processed_for_keys(spark, source_dir, dim_entity)
    return by_rating(reviews, dim), by_count(reviews, dim)


def best_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the authors on both of this run's author lists."""
    rating, count = _both_lists(spark, source_dir, "authors", popular_authors_average_rating,
                                popular_authors_review_count)
    return _mart_job(spark, source_dir, "best_authors", lambda: best_authors(rating, count))


def best_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the books on both lists, mean rating as a whole number."""
    rating, count = _both_lists(spark, source_dir, "books", popular_books_average_rating,
                                popular_books_review_count)
    return _mart_job(spark, source_dir, "best_books", lambda: best_books(rating, count))


def best_books_exact_mean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books on both of this run's book lists, with the exact mean rating."""
    rating, count = _both_lists(spark, source_dir, "books", popular_books_average_rating,
                                popular_books_review_count)
    return best_books(rating, count, exact_mean=True)


def recommend_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose stored rating and whose author's stored rating exceed 3.5."""
    return recommend_books(processed(spark, source_dir, "books"),
                           processed(spark, source_dir, "authors"))


def join_books_authors(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Each book row paired with each author row named by its ``authors`` id."""
    b = books.select("book_id", "title", F.col("average_rating").alias("book_rating"),
                     F.col("authors").alias("author_id"))
    a = authors.select("author_id", "name", F.col("average_rating").alias("author_rating"))
    return b.join(a, on="author_id", how="inner").select(
        "book_id", "title", "book_rating", "author_id", "name", "author_rating")


def join_books_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed books paired with their author's processed rows."""
    return join_books_authors(processed(spark, source_dir, "books"),
                              processed(spark, source_dir, "authors"))


def reviews_with_catalogue(reviews: DataFrame, book_versions: DataFrame) -> DataFrame:
    """Each review with its book's catalogue entry as it stood when the review was created.

    Entries tied on their time each give a row, but for exact copies.  A review without
    an entry that early has null entry columns.
    """
    entries = (book_versions.where(F.col("book_id").isNotNull() & F.col(VERSION_COLUMN).isNotNull())
               .select("book_id", F.col(VERSION_COLUMN).alias("catalogue_at"), "title", "authors",
                       F.col("average_rating").alias("catalogue_rating"),
                       row_digest([c for c in book_versions.columns if c != "file_id"]).alias("_row")).distinct().drop("_row"))
    reviewed = reviews.select("review_id", "book_id", "review_rating", F.col(VERSION_COLUMN).alias("reviewed_at"))
    valid = version_as_of(reviewed, entries, "book_id", "reviewed_at", "catalogue_at").withColumnRenamed("as_of", "catalogue_at")
    return (reviewed.join(valid, ["book_id", "reviewed_at"], "left").join(entries, ["book_id", "catalogue_at"], "left")
            .select("review_id", "book_id", "review_rating", "reviewed_at", "catalogue_at", "title", "authors", "catalogue_rating"))


def reviews_with_catalogue_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews paired with the catalogue entries valid at their creation."""
    return reviews_with_catalogue(processed(spark, source_dir, "reviews"), read_versions(spark, source_dir, "books"))


def ordered_book_lists(lists: dict[str, tuple[DataFrame, str]], marts: Warehouse) -> DataFrame:
    """Store book lists with their lowest metric first and return them with positions.

    ``lists`` gives each list and its metric by name.  Repeated rows of one book share a position.
    """
    parts = []
    for name, (rows, metric) in lists.items():
        marts.replace(name, order_by_metric(rows, metric, "book_id"))
        place = Window.partitionBy("mart").orderBy(F.asc_nulls_last("metric"), F.asc_nulls_last("book_id"))
        parts.append(marts.read(name).select(F.lit(name).alias("mart"), "book_id", "title", F.col(metric).cast("double").alias("metric"))
                     .select("mart", F.rank().over(place).alias("position"), "book_id", "title", "metric"))
    return reduce(DataFrame.unionByName, parts)


def ordered_book_lists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store both top-ten book lists in ascending order and return them with positions."""
    reviews, books = processed_reviews_since(spark, source_dir, WINDOW_START), processed_for_keys(spark, source_dir, "books")
    return ordered_book_lists({
        "popular_books_review_count": (popular_books_review_count(reviews, books), "review_count"),
        "popular_books_average_rating": (popular_books_average_rating(reviews, books), "average_reviews_rating"),
    }, Warehouse(spark, f"{tables_root(spark, 'ordered_book_lists')}/marts"))


def _load_warehouse_from_sources(spark: SparkSession, source_dir: str, root: str) -> Warehouse:
    warehouse = Warehouse(spark, f"{root}/warehouse")
    for entity in ("authors", "reviews", "books"):
        warehouse.replace(entity, processed(spark, source_dir, entity))
    return warehouse


def refresh_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily analytics run over warehouse tables built from the landed data."""
    warehouse = _load_warehouse_from_sources(spark, source_dir, run_dir(spark, "refresh_marts"))
    return refresh_marts(warehouse, Warehouse(spark, f"{tables_root(spark, 'refresh_marts')}/marts"))


def marts_quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four top-10 lists; fails naming the first empty one."""
    reviews = processed_reviews_since(spark, source_dir, WINDOW_START)
    authors = processed_for_keys(spark, source_dir, "authors")
    books = processed_for_keys(spark, source_dir, "books")
    report = quality_report({
        "popular_authors_review_count": popular_authors_review_count(reviews, authors),
        "popular_authors_average_rating": popular_authors_average_rating(reviews, authors),
        "popular_books_review_count": popular_books_review_count(reviews, books),
        "popular_books_average_rating": popular_books_average_rating(reviews, books),
    })
    root = run_dir(spark, "marts_quality_gate")
    report.write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    check_not_empty(report)
    return report


def mart_append_rerun_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The author review-count mart refreshed twice in append mode."""
    marts = Warehouse(spark, run_dir(spark, "mart_append_rerun"))
    name = "popular_authors_review_count"
    for _ in range(2):
        marts.append(name, popular_authors_review_count(
            processed_reviews_since(spark, source_dir, WINDOW_START), processed_for_keys(spark, source_dir, "authors")))
    return marts.read(name)


def monthly_top_authors_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly leaderboards, one partition per month, and return them.

    The mart is a versioned table partitioned by month: a backfill writes a
    new version, in which the months it computed replace their earlier contents.
    """
    marts = Warehouse(spark, f"{tables_root(spark, 'monthly_top_authors_backfill')}/marts")
    backfill_months(marts, "monthly_top_authors",
                    monthly_top_authors(processed(spark, source_dir, "reviews"),
                                        processed(spark, source_dir, "authors")))
    return marts.read("monthly_top_authors").select("month", "author_id", "review_count", "name")


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

def _sql_window(alias: str = "r") -> str:
    return (f"{alias}.record_create_timestamp > TIMESTAMP '{WINDOW_START}' AND "
            f"{alias}.record_create_timestamp < TIMESTAMP '{WINDOW_END}'")


def _top_sql(key: str, metric_sql: str, metric: str) -> str:
    from shelfwise.plans.transforms import PROCESSED_REVIEWS_SQL
    return (f"(SELECT {key}, {metric_sql} AS {metric} FROM {PROCESSED_REVIEWS_SQL} r "
            f"WHERE {_sql_window()} GROUP BY {key} "
            f"ORDER BY {metric} DESC NULLS LAST, {key} ASC NULLS LAST LIMIT {TOP_K})")


def _author_list_sql(metric_sql: str, metric: str) -> str:
    from shelfwise.plans.transforms import PROCESSED_AUTHORS_SQL
    cols = ", ".join(f"a.{c}" for c in AUTHOR_MART_COLUMNS)
    return (f"SELECT t.author_id, t.{metric}, {cols} FROM {_top_sql('author_id', metric_sql, metric)} t "
            f"JOIN {PROCESSED_AUTHORS_SQL} a ON a.author_id = t.author_id")


def _book_list_sql(metric_sql: str, metric: str) -> str:
    from shelfwise.plans.transforms import PROCESSED_BOOKS_SQL
    cols = ", ".join(f"b.{c}" for c in BOOK_MART_COLUMNS)
    return (f"SELECT t.book_id, t.{metric}, {cols} FROM {_top_sql('book_id', metric_sql, metric)} t "
            f"JOIN {PROCESSED_BOOKS_SQL} b ON b.book_id = t.book_id")


POPULAR_AUTHORS_REVIEW_COUNT_SQL = _author_list_sql("count(review_id)", "review_count")
POPULAR_AUTHORS_AVERAGE_RATING_SQL = _author_list_sql("avg(review_rating)",
                                                      "average_review_rating")
POPULAR_BOOKS_REVIEW_COUNT_SQL = _book_list_sql("count(review_id)", "review_count")
POPULAR_BOOKS_AVERAGE_RATING_SQL = _book_list_sql("avg(review_rating)", "average_reviews_rating")

BEST_AUTHORS_SQL = (
    "SELECT r.author_id, c.review_count, r.average_review_rating, "
    + ", ".join(f"r.{c}" for c in AUTHOR_MART_COLUMNS)
    + f" FROM ({POPULAR_AUTHORS_AVERAGE_RATING_SQL}) r "
    f"JOIN ({POPULAR_AUTHORS_REVIEW_COUNT_SQL}) c ON r.author_id = c.author_id")


def _best_books_sql(rating: str) -> str:
    return (f"SELECT r.book_id, {rating} AS average_reviews_rating, c.review_count, "
            + ", ".join(f"r.{c}" for c in BOOK_MART_COLUMNS)
            + f" FROM ({POPULAR_BOOKS_AVERAGE_RATING_SQL}) r "
            f"JOIN ({POPULAR_BOOKS_REVIEW_COUNT_SQL}) c ON r.book_id = c.book_id")


# DuckDB's round() on a double rounds halves away from zero; round_even() is to even.
BEST_BOOKS_SQL = _best_books_sql("CAST(round_even(r.average_reviews_rating, 0) AS BIGINT)")
BEST_BOOKS_EXACT_MEAN_SQL = _best_books_sql("r.average_reviews_rating")


def _recommend_sql() -> str:
    from shelfwise.plans.transforms import PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL
    return ("SELECT b.title, a.name AS author, a.average_rating AS average_rating_author, "
            "b.average_rating AS average_rating_book, b.ratings_count AS ratings_count_book "
            f"FROM {PROCESSED_BOOKS_SQL} b JOIN {PROCESSED_AUTHORS_SQL} a ON b.authors = a.author_id "
            "WHERE b.average_rating > 3.5 AND a.average_rating > 3.5")


RECOMMEND_BOOKS_SQL = _recommend_sql()


def _join_books_authors_sql() -> str:
    from shelfwise.plans.transforms import PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL
    return ("SELECT b.book_id, b.title, b.average_rating AS book_rating, a.author_id, a.name, "
            "a.average_rating AS author_rating "
            f"FROM {PROCESSED_BOOKS_SQL} b JOIN {PROCESSED_AUTHORS_SQL} a ON b.authors = a.author_id")


JOIN_BOOKS_AUTHORS_SQL = _join_books_authors_sql()


def _monthly_sql() -> str:
    from shelfwise.plans.transforms import PROCESSED_AUTHORS_SQL, PROCESSED_REVIEWS_SQL
    return (
        "SELECT t.month, t.author_id, t.review_count, a.name FROM ("
        "SELECT *, row_number() OVER (PARTITION BY month ORDER BY review_count DESC, "
        "author_id ASC NULLS LAST) AS rk FROM ("
        "SELECT CAST(date_trunc('month', record_create_timestamp) AS DATE) AS month, author_id, "
        f"count(review_id) AS review_count FROM {PROCESSED_REVIEWS_SQL} r "
        "WHERE record_create_timestamp <> date_trunc('month', record_create_timestamp) "
        "GROUP BY 1, 2)) t "
        f"JOIN {PROCESSED_AUTHORS_SQL} a ON a.author_id = t.author_id WHERE t.rk <= {TOP_K}")


MONTHLY_TOP_AUTHORS_BACKFILL_SQL = _monthly_sql()

MART_APPEND_RERUN_SQL = (f"SELECT * FROM ({POPULAR_AUTHORS_REVIEW_COUNT_SQL}) "
                         f"UNION ALL SELECT * FROM ({POPULAR_AUTHORS_REVIEW_COUNT_SQL})")

ORDERED_BOOK_LISTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS mart, rank() OVER (ORDER BY {metric} ASC NULLS LAST, book_id ASC NULLS LAST)::INTEGER AS position, "
    f"book_id, title, {metric}::DOUBLE AS metric FROM ({sql})"
    for name, metric, sql in (("popular_books_review_count", "review_count", POPULAR_BOOKS_REVIEW_COUNT_SQL),
                              ("popular_books_average_rating", "average_reviews_rating", POPULAR_BOOKS_AVERAGE_RATING_SQL)))


def _as_of_sql() -> str:
    from shelfwise.plans.transforms import PROCESSED_REVIEWS_SQL
    return ("WITH c AS (SELECT DISTINCT * EXCLUDE (file_id) FROM book_versions) "
            "SELECT r.review_id, r.book_id, r.review_rating, r.record_create_timestamp AS reviewed_at, c.record_create_timestamp AS catalogue_at, "
            "c.title, c.authors, c.average_rating AS catalogue_rating "
            f"FROM (SELECT *, (SELECT max(record_create_timestamp) FROM c WHERE c.book_id = p.book_id "
            f"AND c.record_create_timestamp <= p.record_create_timestamp) AS at FROM {PROCESSED_REVIEWS_SQL} p) r "
            "LEFT JOIN c ON c.book_id = r.book_id AND c.record_create_timestamp = r.at")


REVIEWS_WITH_CATALOGUE_AS_OF_SQL = _as_of_sql()
