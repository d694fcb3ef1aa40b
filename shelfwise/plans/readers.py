"""What readers and their reviews say about books: related books, fair ratings,
keywords, text sizes, and how long reviewers stay.

All jobs read the processed reviews.  One book holds a large share of them and some
users have reviewed very many books, so rows are counted per group before anything is
compared, and no group is ever held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_review_text
from shelfwise.plans.transforms import PROCESSED_REVIEWS_SQL, processed, squeeze_sql
from shelfwise.schemas import VERSION_COLUMN
from shelfwise.sources.tables import stored

WORD = r"[\p{L}\p{M}\p{Nd}]+"
CHUNK = 256          # books of one user that are paired in one row
TASK_PAIRS = 1 << 20  # pairs of books that one task forms or counts
PENALTY = 5.0        # weight of the squared offsets
TOLERANCE = 1e-4     # largest error of an adjusted rating
MAX_STEPS = 500


def book_pairs(read: DataFrame) -> DataFrame:
    """Every two books ``a < b`` of one user, once for each user who has both.

    ``read`` has distinct rows of ``user_id`` and ``book_id``.  A user's books are first dealt
    to chunks, and each two chunks are a row of their own: the pairs of a user with very many
    books spread over many tasks, and none is left out.  Few bytes of books make very many
    pairs, so both these rows and the pairs are dealt to tasks by the number of pairs,
    ``TASK_PAIRS`` for each.  Equal pairs end up in one task.
    """
    active = read.groupBy("user_id").agg(F.count("*").alias("books")).where("books > 1")
    chunks = stored(
        read.join(active, "user_id")
        .withColumn("chunk", F.pmod(F.xxhash64("book_id"), F.ceil(F.col("books") / CHUNK)))
        .groupBy("user_id", "chunk").agg(F.collect_list("book_id").alias("books")), "book-chunks")
    others = chunks.select("user_id", F.col("chunk").alias("other_chunk"), F.col("books").alias("others"))
    pairs = active.agg(F.sum(F.expr("books * (books - 1) div 2"))).first()[0] or 0
    tasks = 1 + pairs // TASK_PAIRS
    return (chunks.join(others, "user_id").where("chunk <= other_chunk")
            .repartition(tasks, "user_id", "chunk", "other_chunk")
            .select("chunk", "other_chunk", F.explode("books").alias("x"), "others")
            .select("chunk", "other_chunk", "x", F.explode("others").alias("y"))
            .where("x < y OR (x > y AND chunk < other_chunk)")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .repartition(tasks, "a", "b"))


def readers_also_reviewed(reviews: DataFrame, k: int = 10, least_common: int = 2) -> DataFrame:
    """For each book, the ``k`` other books whose reviewers overlap most with its own.

    The overlap is the share of common reviewers among all reviewers of the two books
    (Jaccard similarity).  Pairs are formed per user (see ``book_pairs``).
    """
    read = stored(reviews.where("user_id IS NOT NULL AND book_id IS NOT NULL").select("user_id", "book_id").distinct(), "reviewed-books")
    readers = read.groupBy("book_id").agg(F.count("*").alias("readers"))
    common = (book_pairs(read).groupBy("a", "b").agg(F.count("*").alias("common_reviewers"))
              .where(F.col("common_reviewers") >= least_common))
    similar = (common.join(readers.toDF("a", "a_readers"), "a").join(readers.toDF("b", "b_readers"), "b")
               .withColumn("similarity", F.col("common_reviewers") / (F.col("a_readers") + F.col("b_readers") - F.col("common_reviewers")))
               .select(F.inline(F.array(*(F.struct(F.col(x).alias("book_id"), F.col(y).alias("similar_book_id"), "common_reviewers", "similarity")
                                          for x, y in (("a", "b"), ("b", "a")))))))
    best = Window.partitionBy("book_id").orderBy(F.desc("similarity"), "similar_book_id")
    return (similar.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("book_id", "rank", "similar_book_id", "common_reviewers", "similarity"))


def leniency_adjusted_book_ratings(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """Mean rating of each book, and the rating it would have from reviewers of average leniency.

    Each rating is the overall mean plus an offset of its user, an offset of its book and
    an error.  The offsets minimise the squared errors plus ``penalty`` times the squared
    offsets.  With the users' offsets eliminated, the books' offsets solve a linear
    system, found by conjugate gradients.  A step sends one number per rating from books to
    users and back, and its result is written, so plans don't grow.  The smallest eigenvalue of
    the system is at least ``penalty``, so no offset is further off than the length of the
    residual divided by ``penalty``: the search ends when that is below ``tolerance``.
    """
    rated = stored(reviews.where("user_id IS NOT NULL AND book_id IS NOT NULL AND review_rating IS NOT NULL")
                    .groupBy("user_id", "book_id").agg(F.avg("review_rating").alias("rating")), "book-ratings")
    mean = rated.agg(F.avg("rating")).first()[0] or 0.0

    def users_share(values: DataFrame) -> DataFrame:
        """Per book, the sum over its users of what they pass on of ``value``, given by user and book."""
        users = values.groupBy("user_id").agg((F.sum("value") / (F.count("*") + penalty)).alias("share"))
        return rated.join(users, "user_id").groupBy("book_id").agg(F.sum("share").alias("passed_on"))

    deviations = rated.withColumn("value", F.col("rating") - mean)
    books = deviations.groupBy("book_id").agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"), F.sum("value").alias("total"))
    state = stored(
        books.join(users_share(deviations), "book_id")
        .withColumn("residual", F.col("total") - F.col("passed_on"))
        .select("book_id", "raters", "mean_rating", F.lit(0.0).alias("offset"), "residual",
                (F.col("residual") / (F.col("raters") + penalty)).alias("direction")), "book-offsets")

    scaled = F.sum(F.col("residual") * F.col("residual") / (F.col("raters") + penalty))
    length = F.sqrt(F.sum(F.col("residual") * F.col("residual")))
    size, error = state.agg(scaled, length).first()
    for _ in range(MAX_STEPS):
        if not error or error <= tolerance * penalty:
            return state.select("book_id", "raters", "mean_rating", (F.col("offset") + mean).alias("adjusted_rating"))
        sent = rated.join(state.select("book_id", F.col("direction").alias("value")), "book_id")
        moved = stored(state.join(users_share(sent), "book_id").withColumn(
            "image", (F.col("raters") + penalty) * F.col("direction") - F.col("passed_on")).drop("passed_on"), "book-offsets")
        step = size / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        moved = (moved.withColumn("offset", F.col("offset") + step * F.col("direction"))
                 .withColumn("residual", F.col("residual") - step * F.col("image")).drop("image"))
        before = size
        size, error = moved.agg(scaled, length).first()
        state = moved.withColumn("direction", F.col("residual") / (F.col("raters") + penalty) + size / before * F.col("direction"))
    raise ArithmeticError(f"book offsets are still {error / penalty} off after {MAX_STEPS} steps")


def book_review_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each book's reviews apart from those of other books.

    A word is a run of letters, combining marks and digits in lower case.  It scores by
    how often it occurs, times the logarithm of all books by those that have it; words of all
    books are left out.
    """
    words = (reviews.where("book_id IS NOT NULL")
             .select("book_id", F.explode(F.regexp_extract_all(F.lower("review_text"), F.lit(WORD), F.lit(0))).alias("word")))
    counts = stored(words.groupBy("book_id", "word").agg(F.count("*").alias("occurrences")), "book-words")
    spread = counts.groupBy("word").agg(F.count("*").alias("books_with_word"))
    books = counts.agg(F.count_distinct("book_id")).first()[0]
    scored = (counts.join(spread, "word")
              .withColumn("score", F.round(F.col("occurrences") * F.log(F.lit(float(books)) / F.col("books_with_word")), 6)).where("score <> 0"))
    best = Window.partitionBy("book_id").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("book_id", "rank", "word", "occurrences", "books_with_word", "score"))


def review_text_length_profile(reviews: DataFrame) -> DataFrame:
    """Per book (null is one of them), how long its cleaned review texts are in bytes.

    Texts are counted per length first.  The exact quantiles then follow from running
    totals over the lengths, however many texts a book has.
    """
    lengths = (reviews.select("book_id", F.octet_length(clean_review_text("review_text")).cast("long").alias("length"))
               .groupBy("book_id", "length").agg(F.count("*").alias("n")))
    present = F.when(F.col("length").isNotNull(), F.col("n")).otherwise(0)
    book = Window.partitionBy("book_id")
    totals = (lengths.withColumn("upto", F.sum(present).over(book.orderBy(F.asc_nulls_first("length"))))
              .withColumn("all", F.sum(present).over(book)))

    def quantile(percent: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("all") * percent, F.col("length")))

    return totals.groupBy("book_id").agg(
        F.sum(present).alias("texts"), F.sum(F.col("n") - present).alias("missing_texts"),
        F.coalesce(F.sum(F.col("length") * F.col("n")), F.lit(0)).alias("total_bytes"), F.min("length").alias("min_bytes"),
        quantile(50).alias("median_bytes"), quantile(90).alias("p90_bytes"), quantile(99).alias("p99_bytes"), F.max("length").alias("max_bytes"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Of the users who first reviewed in a month, how many reviewed in each month from then on.

    Every cohort has a row for each month up to the last one with reviews, also for those
    in which none of its users was active.
    """
    months = stored(reviews.where("user_id IS NOT NULL").select(
        "user_id", F.to_date(F.date_trunc("month", VERSION_COLUMN)).alias("month")).distinct(), "active-months")
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    active = (months.join(cohorts, "user_id").groupBy("cohort_month", "month").agg(F.count("*").alias("active_users")))
    last = months.agg(F.max("month")).first()[0]
    grid = (cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
            .withColumn("month", F.explode(F.sequence("cohort_month", F.lit(last).cast("date"), F.expr("interval 1 month")))))
    users = F.coalesce("active_users", F.lit(0))
    return (grid.join(active, ["cohort_month", "month"], "left")
            .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
                    users.alias("active_users"), (users / F.col("cohort_size")).alias("retention")))


# -- jobs ----------------------------------------------------------------------

def readers_also_reviewed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten books for each book's 'readers also reviewed' shelf."""
    return readers_also_reviewed(processed(spark, source_dir, "reviews"))


def leniency_adjusted_book_ratings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each book's rating corrected for how harsh or generous its reviewers are."""
    return leniency_adjusted_book_ratings(processed(spark, source_dir, "reviews"))


def book_review_keywords_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten words that set each book's reviews apart, for tags and search."""
    return book_review_keywords(processed(spark, source_dir, "reviews"))


def review_text_length_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lengths of each book's cleaned review texts in bytes, to size text storage."""
    return review_text_length_profile(processed(spark, source_dir, "reviews"))


def reviewer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many users of each month's cohort reviewed again in each later month."""
    return reviewer_retention(processed(spark, source_dir, "reviews"))


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

READERS_ALSO_REVIEWED_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, book_id FROM {PROCESSED_REVIEWS_SQL} WHERE user_id IS NOT NULL AND book_id IS NOT NULL),
n AS (SELECT book_id, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT a.book_id, b.book_id AS similar_book_id, count(*) AS common_reviewers FROM r a JOIN r b USING (user_id)
      WHERE a.book_id <> b.book_id GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT p.*, common_reviewers / (x.n + y.n - common_reviewers) AS similarity
      FROM p JOIN n x ON x.book_id = p.book_id JOIN n y ON y.book_id = similar_book_id)
SELECT book_id, row_number() OVER w AS rank, similar_book_id, common_reviewers, similarity FROM s
WINDOW w AS (PARTITION BY book_id ORDER BY similarity DESC, similar_book_id) QUALIFY rank <= 10"""

BOOK_REVIEW_KEYWORDS_SQL = f"""
WITH w AS (SELECT book_id, unnest(regexp_extract_all(lower(review_text), '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word
           FROM {PROCESSED_REVIEWS_SQL} WHERE book_id IS NOT NULL),
c AS (SELECT book_id, word, count(*) AS occurrences FROM w GROUP BY ALL),
s AS (SELECT *, count(*) OVER (PARTITION BY word) AS books_with_word, (SELECT count(DISTINCT book_id) FROM c) AS books FROM c),
r AS (SELECT *, round(occurrences * ln(books / books_with_word), 6) AS score FROM s)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY score DESC, word) AS rank, word, occurrences, books_with_word, score
FROM r WHERE score <> 0 QUALIFY rank <= 10"""

REVIEW_TEXT_LENGTH_PROFILE_SQL = f"""
WITH t AS (SELECT book_id, strlen({squeeze_sql("replace(review_text, chr(10), '')")}) AS n FROM {PROCESSED_REVIEWS_SQL})
SELECT book_id, count(n) AS texts, count(*) - count(n) AS missing_texts, coalesce(sum(n), 0)::BIGINT AS total_bytes, min(n) AS min_bytes,
  quantile_disc(n, 0.5) AS median_bytes, quantile_disc(n, 0.9) AS p90_bytes, quantile_disc(n, 0.99) AS p99_bytes, max(n) AS max_bytes
FROM t GROUP BY book_id"""

REVIEWER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', record_create_timestamp)::DATE AS month FROM {PROCESSED_REVIEWS_SQL} WHERE user_id IS NOT NULL),
u AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM m),
g AS (SELECT DISTINCT c.cohort_month, d.month FROM u c JOIN
      (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m) d ON d.month >= c.cohort_month)
SELECT cohort_month, datediff('month', cohort_month, g.month)::INTEGER AS months_since, cohort_size, count(u.user_id) AS active_users,
  count(u.user_id) / cohort_size AS retention
FROM g JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM u GROUP BY 1) USING (cohort_month)
LEFT JOIN u USING (cohort_month, month) GROUP BY cohort_month, g.month, cohort_size"""
