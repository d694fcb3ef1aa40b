"""The book catalogue for the site: editions grouped into works, and ready-made book pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.plans.readers import WORD
from shelfwise.plans.transforms import (PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL, PROCESSED_REVIEWS_SQL, processed)
from shelfwise.schemas import VERSION_COLUMN
from shelfwise.session import tables_root
from shelfwise.sources.tables import Warehouse, stored

PAGE_COLUMNS = ["book_id", "title", "author_names", "review_count", "newest_reviews"]


def edition_works(books: DataFrame) -> DataFrame:
    """The work that every book belongs to: ``book_id``, ``work_id``.

    Books are editions of one work if they have the same author and the same title, where
    case, punctuation and white space don't count, or if a chain of such books joins
    them.  A work is named by its smallest book.  Books of one author and title are all linked to the
    first of them, so a title with many editions needs no pairs.
    """
    title = F.array_join(F.regexp_extract_all(F.lower(F.coalesce("title_without_series", "title")), F.lit(WORD), F.lit(0)), " ")
    titles = stored(books.select("book_id", F.col("authors").alias("author_id"), title.alias("title_key")).distinct(), "book-titles")
    named = titles.where("author_id IS NOT NULL AND title_key <> ''")
    first = named.groupBy("author_id", "title_key").agg(F.min("book_id").alias("a"))
    works = connected_components(named.join(first, ["author_id", "title_key"]).select("a", F.col("book_id").alias("b")))
    return (titles.select("book_id").distinct().join(works.toDF("book_id", "work_id"), "book_id", "left")
            .select("book_id", F.coalesce("work_id", "book_id").alias("work_id")))


def work_ratings(works: DataFrame, reviews: DataFrame) -> DataFrame:
    """Editions, reviews and mean rating of each work; reviews are summed per book before they meet the works."""
    per_book = reviews.groupBy("book_id").agg(F.count("*").alias("reviews"), F.count("review_rating").alias("rated"), F.sum("review_rating").alias("total"))
    return (works.join(per_book, "book_id", "left").groupBy("work_id")
            .agg(F.count("*").alias("editions"), F.coalesce(F.sum("reviews"), F.lit(0)).alias("review_count"),
                 F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating")))


def book_page_documents(books: DataFrame, authors: DataFrame, reviews: DataFrame, users: DataFrame, newest: int = 10) -> DataFrame:
    """One nested document per book, with all that its page shows.

    ``entry`` is the book's catalogue row (the first by title, if tied rows repeat the book)
    and ``reviews`` its ``newest`` reviews, latest first, with text, rating and the reviewer's
    name.  ``newest_reviews`` lists their ids, ``review_count`` counts all.  Lists may be empty but
    are never null.  Reviews are ranked without their texts; only those of listed reviews are joined.
    """
    columns = [c for c in books.columns if c not in ("book_id", "title")]
    entries = (books.groupBy("book_id")
               .agg(F.min(F.struct(F.col("title").isNull().alias("untitled"), "title", *columns)).alias("entry"))
               .select("book_id", "entry.title", F.struct(*(F.col(f"entry.{c}") for c in columns)).alias("entry")))

    names = authors.where("name IS NOT NULL").select(F.col("author_id").alias("authors"), "name").distinct()
    author_names = (books.select("book_id", "authors").distinct().join(names, "authors")
                    .groupBy("book_id").agg(F.sort_array(F.collect_set("name")).alias("author_names")))

    written = stored(reviews.where("book_id IS NOT NULL").groupBy("book_id", "review_id").agg(F.max(VERSION_COLUMN).alias(VERSION_COLUMN)), "dated-reviews")
    counts = written.groupBy("book_id").agg(F.count("*").alias("review_count"))
    latest_first = Window.partitionBy("book_id").orderBy(F.desc(VERSION_COLUMN), "review_id")
    listed = written.withColumn("place", F.row_number().over(latest_first)).where(F.col("place") <= newest)

    key = ["book_id", "review_id", VERSION_COLUMN]
    texts = (reviews.select(*key, "review_text", "review_rating", "user_id").join(listed, key)
             .groupBy(*key, "place").agg(F.min(F.struct("review_text", "review_rating", "user_id")).alias("r")).select(*key, "place", "r.*"))
    reviewers = users.groupBy("user_id").agg(F.min(F.coalesce("user_display_name", "user_name")).alias("reviewer"))
    shown = (texts.join(reviewers, "user_id", "left").groupBy("book_id")
             .agg(F.sort_array(F.collect_list(F.struct("place", "review_id", VERSION_COLUMN, "review_rating", "review_text", "reviewer"))).alias("reviews")))

    pages = entries.join(author_names, "book_id", "left").join(counts, "book_id", "left").join(shown, "book_id", "left")
    return pages.select("book_id", "title", F.coalesce("author_names", F.array().cast("array<string>")).alias("author_names"),
                        F.coalesce("review_count", F.lit(0)).alias("review_count"),
                        F.coalesce("reviews.review_id", F.array().cast("array<bigint>")).alias("newest_reviews"), "entry",
                        F.coalesce("reviews", F.array().cast(shown.schema["reviews"].dataType)).alias("reviews"))


# -- jobs ----------------------------------------------------------------------

def combine_book_editions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the work of every book, and return each work's editions, reviews and mean rating."""
    store = Warehouse(spark, tables_root(spark, "combine_book_editions"))
    store.replace("book_works", edition_works(processed(spark, source_dir, "books")))
    return work_ratings(store.read("book_works"), processed(spark, source_dir, "reviews"))


def book_page_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one document per book for the site's book pages, and return their main fields."""
    store = Warehouse(spark, tables_root(spark, "book_page_documents"))
    store.replace("book_pages", book_page_documents(*(processed(spark, source_dir, e) for e in ("books", "authors", "reviews", "users"))))
    return store.read("book_pages").select(*PAGE_COLUMNS)


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

COMBINE_BOOK_EDITIONS_SQL = f"""
WITH RECURSIVE t AS (
  SELECT DISTINCT book_id, authors, array_to_string(regexp_extract_all(lower(coalesce(title_without_series, title)), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), ' ') AS title_key
  FROM {PROCESSED_BOOKS_SQL}),
l AS (SELECT DISTINCT x.book_id AS a, y.book_id AS b FROM t x JOIN t y USING (authors, title_key) WHERE title_key <> ''),
c AS (SELECT book_id, book_id AS work_id FROM t UNION SELECT l.b, c.work_id FROM c JOIN l ON l.a = c.book_id),
w AS (SELECT book_id, min(work_id) AS work_id FROM c GROUP BY 1)
SELECT work_id, count(DISTINCT w.book_id) AS editions, count(r.review_id) AS review_count, avg(r.review_rating) AS mean_rating
FROM w LEFT JOIN {PROCESSED_REVIEWS_SQL} r ON r.book_id = w.book_id GROUP BY work_id"""

BOOK_PAGE_DOCUMENTS_SQL = f"""
WITH b AS (SELECT * FROM {PROCESSED_BOOKS_SQL}),
n AS (SELECT book_id, list_sort(list(DISTINCT a.name)) AS names FROM b JOIN {PROCESSED_AUTHORS_SQL} a ON a.author_id = b.authors
      WHERE a.name IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT book_id, review_id, record_create_timestamp AS t FROM {PROCESSED_REVIEWS_SQL}),
v AS (SELECT book_id, count(*) AS reviews, list(review_id ORDER BY t DESC, review_id)[1:10] AS newest FROM d GROUP BY 1)
SELECT book_id, min(title) AS title, coalesce(any_value(names), []) AS author_names, coalesce(any_value(reviews), 0) AS review_count,
  coalesce(any_value(newest), []) AS newest_reviews
FROM b LEFT JOIN n USING (book_id) LEFT JOIN v USING (book_id) GROUP BY book_id"""
