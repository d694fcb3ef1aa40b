"""Data-quality reports over the landed and processed tables.

They find what the load would silently lose or mix up: rows that can never be
a latest version, exact copies, ties at the latest version, late arrivals,
references to missing rows, and unexpected version depths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import squeeze_whitespace
from shelfwise.operators import versions as V
from shelfwise.operators.quality import check_not_empty, quality_report, row_counts
from shelfwise.plans.transforms import (PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL,
                                        PROCESSED_REVIEWS_SQL, PROCESSED_USERS_SQL, latest_sql,
                                        processed, read_versions, squeeze_sql)
from shelfwise.schemas import SPECS, VERSION_COLUMN
from shelfwise.session import run_dir, source_table

VERSION_TABLES = {s.versions_table: s for s in SPECS.values()}
# Report order of the per-table checks.
VERSION_TABLE_ORDER = ["review_versions", "book_versions", "author_versions", "user_versions"]


def _flag_missing(rows: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    # The distinct keys are written first: adaptive execution splits a hot key
    # only if both sides of the join are shuffled for the join itself.
    path = run_dir(rows.sparkSession, f"known-{key}")
    keys.select(F.col(key).alias(column)).where(F.col(column).isNotNull()).distinct().write.parquet(path)
    present = rows.sparkSession.read.parquet(path).withColumn(flag, F.lit(False))
    return (rows.join(present, on=column, how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(True))))


def orphan_reviews(reviews: DataFrame, books: DataFrame, authors: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Review rows naming a book, author or user with no processed row."""
    r = reviews.select("review_id", "book_id", "author_id", "user_id")
    r = _flag_missing(r, "book_id", books, "book_id", "missing_book")
    r = _flag_missing(r, "author_id", authors, "author_id", "missing_author")
    r = _flag_missing(r, "user_id", users, "user_id", "missing_user")
    return (r.where(F.col("missing_book") | F.col("missing_author") | F.col("missing_user"))
            .select("review_id", "book_id", "author_id", "user_id", "missing_book",
                    "missing_author", "missing_user"))


def books_missing_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Book rows whose ``authors`` is null or names no processed author."""
    ids = authors.select(F.col("author_id").alias("authors"))
    return books.select("book_id", "title", "authors").join(ids, on="authors", how="left_anti") \
        .select("book_id", "title", "authors")


def review_author_mismatch(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Review rows whose author differs from the author on the reviewed book."""
    r = reviews.select("review_id", "book_id", F.col("author_id").alias("review_author_id"))
    b = books.select("book_id", F.col("authors").alias("book_author_id"))
    return (r.join(b, on="book_id", how="inner")
            .where(F.col("review_author_id").isNotNull() & F.col("book_author_id").isNotNull()
                   & (F.col("review_author_id") != F.col("book_author_id")))
            .select("review_id", "book_id", "review_author_id", "book_author_id"))


def exact_duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct full rows (nulls equal) and the difference.

    Rows are compared by digest, so no text is shuffled.
    """
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(V.row_digest(df.columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(F.sum("_n").alias("row_count"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                             F.col("distinct_rows").cast("long")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))


def landing_file_row_counts(files: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """Per landed file: version rows it delivered and their version span."""
    rows = reduce(DataFrame.unionByName, [t.select("file_id", VERSION_COLUMN) for t in tables])
    per_file = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"),
                                           F.min(VERSION_COLUMN).alias("min_version"),
                                           F.max(VERSION_COLUMN).alias("max_version"))
    return (files.select("file_id", "path").join(per_file, on="file_id", how="left")
            .select("file_id", "path", F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                    "min_version", "max_version"))


def author_history(author_versions: DataFrame) -> DataFrame:
    """Every distinct landed author version as a validity interval."""
    cols = [c for c in author_versions.columns if c != "file_id"]
    rows = (author_versions.where(F.col("author_id").isNotNull()
                                  & F.col(VERSION_COLUMN).isNotNull())
            .select(*cols).dropDuplicates())
    return (V.validity_intervals(rows, "author_id")
            .select("author_id", squeeze_whitespace("name").alias("name"), "role",
                    "average_rating", "valid_from", "valid_to", "is_current"))


# -- jobs ----------------------------------------------------------------------

def _versions(spark, source_dir):
    return {t: source_table(spark, source_dir, t) for t in VERSION_TABLE_ORDER}


def orphan_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews naming a book, author or user with no processed row."""
    return orphan_reviews(*(processed(spark, source_dir, e)
                            for e in ("reviews", "books", "authors", "users")))


def books_missing_author_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed books whose author id is missing or unknown."""
    return books_missing_author(processed(spark, source_dir, "books"),
                                processed(spark, source_dir, "authors"))


def review_author_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews whose author differs from the reviewed book's author."""
    return review_author_mismatch(processed(spark, source_dir, "reviews"),
                                  processed(spark, source_dir, "books"))


def null_key_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return landed rows with a null key or version, per table."""
    parts = [V.null_key_rows(df, VERSION_TABLES[name].key)
             .select(F.lit(name).alias("table_name"), "*")
             for name, df in _versions(spark, source_dir).items()]
    out = f"{run_dir(spark, 'null_key_quarantine')}/null_key_quarantine"
    reduce(DataFrame.unionByName, parts).write.parquet(out)
    return spark.read.parquet(out)


def exact_duplicate_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of each landed version table."""
    return exact_duplicate_rows(_versions(spark, source_dir))


def latest_version_ties_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys keeping several rows at their latest version, copies told from conflicts."""
    parts = [V.latest_version_ties(df, VERSION_TABLES[name].key)
             .select(F.lit(name).alias("table_name"), "*")
             for name, df in _versions(spark, source_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def late_arriving_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed review rows older than a version that landed before them."""
    return V.late_arrivals(read_versions(spark, source_dir, "reviews"),
                           source_table(spark, source_dir, "landing_files"), "review_id")


def landing_file_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version rows and version span delivered by each landed file."""
    return landing_file_row_counts(source_table(spark, source_dir, "landing_files"),
                                   list(_versions(spark, source_dir).values()))


RAW_TABLES = ["review_versions", "book_versions", "author_versions", "user_versions",
              "wide_records", "landing_files"]


def raw_table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of every landed table, for monitoring loads."""
    return row_counts({t: source_table(spark, source_dir, t) for t in RAW_TABLES})


def version_depth_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many keys have each number of versions, per landed table."""
    parts = [V.version_depth_histogram(df, VERSION_TABLES[name].key)
             .select(F.lit(name).alias("table_name"), "versions", "keys")
             for name, df in _versions(spark, source_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def max_version_per_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version, version count and rows at the latest, per review key."""
    return V.max_version_by_key(read_versions(spark, source_dir, "reviews"), "review_id")


def author_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the author history table."""
    out = f"{run_dir(spark, 'author_history')}/author_history"
    author_history(read_versions(spark, source_dir, "authors")).write.parquet(out)
    return spark.read.parquet(out)


def warehouse_quality_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four processed tables; fails naming the first empty one."""
    report = quality_report({e: processed(spark, source_dir, e)
                             for e in ("authors", "reviews", "books", "users")})
    out = f"{run_dir(spark, 'warehouse_quality_gate')}/report"
    report.write.parquet(out)
    report = spark.read.parquet(out)
    check_not_empty(report)
    return report


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

ORPHAN_REVIEWS_SQL = (
    "SELECT * FROM (SELECT review_id, book_id, author_id, user_id, "
    f"(book_id IS NULL OR book_id NOT IN (SELECT book_id FROM {PROCESSED_BOOKS_SQL})) "
    "AS missing_book, "
    f"(author_id IS NULL OR author_id NOT IN (SELECT author_id FROM {PROCESSED_AUTHORS_SQL})) "
    "AS missing_author, "
    f"(user_id IS NULL OR user_id NOT IN (SELECT user_id FROM {PROCESSED_USERS_SQL})) "
    f"AS missing_user FROM {PROCESSED_REVIEWS_SQL} r) "
    "WHERE missing_book OR missing_author OR missing_user")

BOOKS_MISSING_AUTHOR_SQL = (
    f"SELECT book_id, title, authors FROM {PROCESSED_BOOKS_SQL} b WHERE authors IS NULL OR "
    f"authors NOT IN (SELECT author_id FROM {PROCESSED_AUTHORS_SQL})")

REVIEW_AUTHOR_MISMATCH_SQL = (
    "SELECT r.review_id, r.book_id, r.author_id AS review_author_id, b.authors AS book_author_id "
    f"FROM {PROCESSED_REVIEWS_SQL} r JOIN {PROCESSED_BOOKS_SQL} b ON r.book_id = b.book_id "
    "WHERE r.author_id IS NOT NULL AND b.authors IS NOT NULL AND r.author_id <> b.authors")


def _per_table_sql(template) -> str:
    return " UNION ALL ".join(template(t, VERSION_TABLES[t].key) for t in VERSION_TABLE_ORDER)


NULL_KEY_QUARANTINE_SQL = _per_table_sql(lambda t, k: (
    f"SELECT '{t}' AS table_name, file_id, {k} AS key_value, record_create_timestamp, "
    f"CASE WHEN {k} IS NULL AND record_create_timestamp IS NULL THEN 'both' "
    f"WHEN {k} IS NULL THEN 'null key' ELSE 'null version' END AS reason FROM {t} "
    f"WHERE {k} IS NULL OR record_create_timestamp IS NULL"))

EXACT_DUPLICATE_ROWS_SQL = _per_table_sql(lambda t, k: (
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) "
    "AS duplicate_rows"))

LATEST_VERSION_TIES_SQL = _per_table_sql(lambda t, k: (
    f"SELECT '{t}' AS table_name, {k} AS key_value, max(record_create_timestamp) AS "
    "latest_version, count(*) AS rows_at_latest, count(DISTINCT x) AS distinct_at_latest, "
    f"count(DISTINCT x) > 1 AS conflict FROM (SELECT l.*, l AS x FROM {latest_sql(t, k)} l) "
    f"GROUP BY {k} HAVING count(*) > 1"))

LATE_ARRIVING_VERSIONS_SQL = (
    "SELECT review_id, file_id, record_create_timestamp, newer_seen FROM ("
    "SELECT r.review_id, r.file_id, r.record_create_timestamp, (SELECT max(p.record_create_timestamp) "
    "FROM review_versions p JOIN landing_files pf ON p.file_id = pf.file_id "
    "WHERE p.review_id = r.review_id AND p.record_create_timestamp IS NOT NULL AND "
    "(pf.modified_at < f.modified_at OR (pf.modified_at = f.modified_at AND pf.file_id < f.file_id))"
    ") AS newer_seen FROM review_versions r JOIN landing_files f ON r.file_id = f.file_id "
    "WHERE r.review_id IS NOT NULL AND r.record_create_timestamp IS NOT NULL) "
    "WHERE newer_seen > record_create_timestamp")

LANDING_FILE_ROW_COUNTS_SQL = (
    "SELECT f.file_id, f.path, count(v.file_id) AS rows, min(v.record_create_timestamp) AS "
    "min_version, max(v.record_create_timestamp) AS max_version FROM landing_files f LEFT JOIN ("
    + " UNION ALL ".join(f"SELECT file_id, record_create_timestamp FROM {t}"
                         for t in VERSION_TABLE_ORDER)
    + ") v ON v.file_id = f.file_id GROUP BY f.file_id, f.path")

RAW_TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES)

VERSION_DEPTH_HISTOGRAM_SQL = _per_table_sql(lambda t, k: (
    f"SELECT '{t}' AS table_name, versions, count(*) AS keys FROM (SELECT {k}, count(*) AS "
    f"versions FROM {t} WHERE {k} IS NOT NULL GROUP BY 1) GROUP BY versions"))

MAX_VERSION_PER_KEY_SQL = (
    "SELECT review_id, max(record_create_timestamp) AS latest_version, count(*) AS versions, "
    "count(*) FILTER (WHERE record_create_timestamp = m) AS rows_at_latest FROM ("
    "SELECT *, max(record_create_timestamp) OVER (PARTITION BY review_id) AS m FROM "
    "review_versions WHERE review_id IS NOT NULL) GROUP BY review_id")

AUTHOR_HISTORY_SQL = (
    "SELECT author_id, " + squeeze_sql("name") + " AS name, role, average_rating, "
    "record_create_timestamp AS valid_from, v.valid_to, v.valid_to IS NULL AS is_current FROM "
    "(SELECT DISTINCT * EXCLUDE (file_id) FROM author_versions WHERE author_id IS NOT NULL AND "
    "record_create_timestamp IS NOT NULL) d JOIN (SELECT author_id AS k, record_create_timestamp "
    "AS ts, lead(record_create_timestamp) OVER (PARTITION BY author_id ORDER BY "
    "record_create_timestamp) AS valid_to FROM (SELECT DISTINCT author_id, record_create_timestamp "
    "FROM author_versions WHERE author_id IS NOT NULL AND record_create_timestamp IS NOT NULL)) v "
    "ON d.author_id = v.k AND d.record_create_timestamp = v.ts")

WAREHOUSE_QUALITY_GATE_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {sql} x"
    for e, sql in (("authors", PROCESSED_AUTHORS_SQL), ("reviews", PROCESSED_REVIEWS_SQL),
                   ("books", PROCESSED_BOOKS_SQL), ("users", PROCESSED_USERS_SQL)))
