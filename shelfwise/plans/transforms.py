"""Processing landed versions into the processed entity tables.

For every entity: drop rows with a null key or version, keep every row at the
key's latest version (ties and exact copies stay), clean, and drop the
landing bookkeeping column ``file_id``.  Reviews are cleaned only after the
latest version is chosen, so a bad date in a superseded row is harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_review_timestamp
from shelfwise.functions.text import clean_review_text, squeeze_whitespace
from shelfwise.operators.versions import latest_by_key
from shelfwise.schemas import (AUTHOR_SPEC, BOOK_SPEC, REVIEW_SPEC, SPECS, USER_SPEC,
                               VERSION_COLUMN, EntitySpec)
from shelfwise.session import run_dir, source_table

REVIEW_DATE_COLUMNS = ("review_added_date", "review_updated_date")


def conform(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Select the entity's columns by name, in table order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def clean_author_names(df: DataFrame) -> DataFrame:
    return df.withColumn("name", squeeze_whitespace("name"))


def parse_review_dates(df: DataFrame) -> DataFrame:
    for c in REVIEW_DATE_COLUMNS:
        df = df.withColumn(c, parse_review_timestamp(c))
    return df


def clean_latest(spec: EntitySpec, latest: DataFrame) -> DataFrame:
    """Apply the entity's cleaning to rows already cut to their latest version."""
    if spec.entity == "authors":
        return clean_author_names(latest)
    if spec.entity == "reviews":
        return parse_review_dates(latest)
    return latest


def process_entity(spec: EntitySpec, raw: DataFrame) -> DataFrame:
    """Latest versions of one entity, cleaned and conformed to its schema."""
    return conform(clean_latest(spec, latest_by_key(raw, spec.key)), spec)


def transform_authors(raw: DataFrame) -> DataFrame:
    """Latest version of each author, names squeezed."""
    return process_entity(AUTHOR_SPEC, raw)


def transform_reviews(raw: DataFrame) -> DataFrame:
    """Latest version of each review, then both review dates parsed."""
    return process_entity(REVIEW_SPEC, raw)


def transform_books(raw: DataFrame) -> DataFrame:
    """Latest version of each book."""
    return process_entity(BOOK_SPEC, raw)


def transform_users(raw: DataFrame) -> DataFrame:
    """Latest version of each user; multi-line locations kept as they are."""
    return process_entity(USER_SPEC, raw)


def with_parsed_dates(latest: DataFrame) -> DataFrame:
    """Keep the date texts and add their parses as ``_added_at`` / ``_updated_at``."""
    return latest.select("*", parse_review_timestamp("review_added_date").alias("_added_at"),
                         parse_review_timestamp("review_updated_date").alias("_updated_at"))


def processed_from_parsed(parsed: DataFrame) -> DataFrame:
    """Processed reviews from ``with_parsed_dates`` output."""
    return conform(parsed.drop("review_added_date", "review_updated_date")
                   .withColumnsRenamed({"_added_at": "review_added_date",
                                        "_updated_at": "review_updated_date"}), REVIEW_SPEC)


def failures_from_parsed(parsed: DataFrame) -> DataFrame:
    """Rows of ``with_parsed_dates`` output whose present date text did not parse."""
    added_bad = F.col("review_added_date").isNotNull() & F.col("_added_at").isNull()
    updated_bad = F.col("review_updated_date").isNotNull() & F.col("_updated_at").isNull()
    return (parsed.where(added_bad | updated_bad)
            .select("review_id", "record_create_timestamp", "review_added_date",
                    "review_updated_date",
                    F.when(added_bad & updated_bad, "both")
                     .when(added_bad, "added").otherwise("updated").alias("failed")))


def review_date_failures(raw: DataFrame) -> DataFrame:
    """Latest review versions whose present date text does not parse.

    ``failed`` is ``added``, ``updated`` or ``both``.  Superseded versions are
    never listed; null dates are not failures; empty text is.  Each date is
    parsed once per row and the flags read the parsed columns.
    """
    return failures_from_parsed(with_parsed_dates(latest_by_key(raw, REVIEW_SPEC.key)))


class ReviewDateError(ValueError):
    """A strict load found review dates that do not parse."""


def transform_reviews_strict(raw: DataFrame) -> DataFrame:
    """``transform_reviews`` that fails when any latest review date is malformed.

    The check is one aggregate (the smallest failing review id), so the parse
    runs inside a projection with shared subexpressions rather than a filter.
    """
    parsed = with_parsed_dates(latest_by_key(raw, REVIEW_SPEC.key))
    bad = ((F.col("review_added_date").isNotNull() & F.col("_added_at").isNull())
           | (F.col("review_updated_date").isNotNull() & F.col("_updated_at").isNull()))
    first_bad = parsed.agg(F.min(F.when(bad, F.col("review_id")))).first()[0]
    if first_bad is not None:
        raise ReviewDateError(f"unparsable review date in review {first_bad}")
    return processed_from_parsed(parsed)


# -- jobs ---------------------------------------------------------------------

def read_versions(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    return source_table(spark, source_dir, SPECS[entity].versions_table)


def processed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """The processed table of ``entity`` computed from the landed versions."""
    return process_entity(SPECS[entity], read_versions(spark, source_dir, entity))


def processed_for_keys(spark: SparkSession, source_dir: str, entity: str) -> Callable[[DataFrame], DataFrame]:
    """A function that gives the processed rows of ``entity`` for a top-k list of keys.

    Versions of other keys are left out right after the scan, before the latest
    ones are chosen, so the size of the entity's table hardly matters.
    """
    spec = SPECS[entity]
    versions = read_versions(spark, source_dir, entity)
    return lambda keys: process_entity(spec, versions.join(F.broadcast(keys), on=spec.key, how="left_semi"))


def processed_reviews_since(spark: SparkSession, source_dir: str, start) -> DataFrame:
    """Processed reviews whose latest version is newer than ``start``.

    Older versions can't be the latest of such a review, so they are left out
    at the scan.  Versions after a window's end stay: they decide which is latest.
    """
    spec = SPECS["reviews"]
    recent = read_versions(spark, source_dir, "reviews").where(
        F.col(VERSION_COLUMN) > F.lit(start).cast("timestamp_ntz"))
    return process_entity(spec, recent)


def _write_processed(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    out = f"{run_dir(spark, f'transform_{entity}')}/processed_{entity}"
    processed(spark, source_dir, entity).write.parquet(out)
    return spark.read.parquet(out)


def transform_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the processed authors table."""
    return _write_processed(spark, source_dir, "authors")


def transform_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the processed books table."""
    return _write_processed(spark, source_dir, "books")


def transform_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the processed users table."""
    return _write_processed(spark, source_dir, "users")


def transform_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the processed reviews and the date quarantine; return the reviews.

    The latest versions are selected and both dates parsed in one pass that
    is written once; the processed table and the quarantine are then plain
    projections of that copy, so the shuffle and the parse each run once.
    """
    root = run_dir(spark, "transform_reviews")
    parsed_path = f"{root}/parsed_reviews"
    with_parsed_dates(latest_by_key(read_versions(spark, source_dir, "reviews"),
                                    REVIEW_SPEC.key)).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    failures_from_parsed(parsed).write.parquet(f"{root}/review_date_quarantine")
    out = f"{root}/processed_reviews"
    processed_from_parsed(parsed).write.parquet(out)
    return spark.read.parquet(out)


def review_date_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the latest review rows with unparsable date text.

    The parsed latest versions are written first and the quarantine filter
    reads those columns: filtering on the parse directly would let the
    optimizer copy the whole parse into the filter, where it is evaluated
    without common-subexpression reuse.
    """
    root = run_dir(spark, "review_date_quarantine")
    parsed_path = f"{root}/parsed_reviews"
    with_parsed_dates(latest_by_key(read_versions(spark, source_dir, "reviews"),
                                    REVIEW_SPEC.key)).write.parquet(parsed_path)
    out = f"{root}/review_date_quarantine"
    failures_from_parsed(spark.read.parquet(parsed_path)).write.parquet(out)
    return spark.read.parquet(out)


def squeeze_author_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed author name next to its cleaned form."""
    return (read_versions(spark, source_dir, "authors")
            .select("author_id", "record_create_timestamp", F.col("name").alias("raw_name"),
                    squeeze_whitespace("name").alias("name")))


def clean_review_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed review text made one clean line."""
    return (read_versions(spark, source_dir, "reviews")
            .select("review_id", "record_create_timestamp",
                    clean_review_text("review_text").alias("review_text")))


def parse_review_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both date texts of every landed review parsed (malformed gives null)."""
    return (read_versions(spark, source_dir, "reviews")
            .select("review_id", "record_create_timestamp",
                    parse_review_timestamp("review_added_date").alias("added_at"),
                    parse_review_timestamp("review_updated_date").alias("updated_at")))


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --
# The same rules written as plain SQL: latest versions by max-and-join, the
# whitespace squeeze as an explicit RE2 class and the date parse by tokens.

def squeeze_sql(expr: str) -> str:
    """SQL for the whitespace squeeze of ``expr``."""
    from shelfwise.functions.text import WHITESPACE_RUN_RE2
    return f"trim(regexp_replace({expr}, '{WHITESPACE_RUN_RE2}', ' ', 'g'), ' ')"


def parse_date_sql(tokens: str) -> str:
    """SQL parsing a review date from its list of space-separated tokens."""
    from shelfwise.functions.dates import MONTH_ABBREVIATIONS
    months = "[" + ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS) + "]"
    month = f"list_position({months}, lower({tokens}[2]))"

    def part(i: int) -> str:
        return f"TRY_CAST(split_part({tokens}[4], ':', {i}) AS INTEGER)"

    return (
        f"CASE WHEN len({tokens}) >= 6"
        f" AND regexp_full_match({tokens}[3], '[0-9]{{1,9}}')"
        f" AND regexp_full_match({tokens}[4], '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"
        f" AND regexp_full_match({tokens}[6], '[0-9]{{1,9}}')"
        f" AND coalesce({month}, 0) > 0 AND {part(3)} < 60"
        f" AND TRY_CAST({tokens}[6] AS INTEGER) BETWEEN 1 AND 9999"
        f" THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',"
        f" TRY_CAST({tokens}[6] AS INTEGER), {month}, TRY_CAST({tokens}[3] AS INTEGER),"
        f" {part(1)}, {part(2)}, {part(3)}), '%Y-%m-%d %H:%M:%S') END")


def latest_sql(table: str, key: str) -> str:
    """SQL for the latest versions of ``table`` (every column but file_id)."""
    return (
        f"(SELECT t.* EXCLUDE (file_id) FROM {table} t JOIN "
        f"(SELECT {key} AS _k, max(record_create_timestamp) AS _m FROM {table} "
        f"WHERE {key} IS NOT NULL AND record_create_timestamp IS NOT NULL GROUP BY 1) mx "
        f"ON t.{key} = mx._k AND t.record_create_timestamp = mx._m)")


PROCESSED_AUTHORS_SQL = (
    "(SELECT author_id, " + squeeze_sql("name") + " AS name, role, profile_url, "
    "average_rating, rating_count, text_review_count, record_create_timestamp FROM "
    + latest_sql("author_versions", "author_id") + ")")

PROCESSED_BOOKS_SQL = latest_sql("book_versions", "book_id")

PROCESSED_USERS_SQL = latest_sql("user_versions", "user_id")

PROCESSED_REVIEWS_SQL = (
    "(SELECT review_id, user_id, book_id, author_id, review_text, review_rating, review_votes, "
    "spoiler_flag, spoiler_state, " + parse_date_sql("_ta") + " AS review_added_date, "
    + parse_date_sql("_tu") + " AS review_updated_date, review_read_count, comments_count, "
    "review_url, record_create_timestamp FROM (SELECT *, "
    "string_split(" + squeeze_sql("review_added_date") + ", ' ') AS _ta, "
    "string_split(" + squeeze_sql("review_updated_date") + ", ' ') AS _tu FROM "
    + latest_sql("review_versions", "review_id") + "))")

TRANSFORM_AUTHORS_SQL = f"SELECT * FROM {PROCESSED_AUTHORS_SQL}"
TRANSFORM_BOOKS_SQL = f"SELECT * FROM {PROCESSED_BOOKS_SQL}"
TRANSFORM_USERS_SQL = f"SELECT * FROM {PROCESSED_USERS_SQL}"
TRANSFORM_REVIEWS_SQL = f"SELECT * FROM {PROCESSED_REVIEWS_SQL}"

SQUEEZE_AUTHOR_NAMES_SQL = (
    "SELECT author_id, record_create_timestamp, name AS raw_name, "
    + squeeze_sql("name") + " AS name FROM author_versions")

CLEAN_REVIEW_TEXT_SQL = (
    "SELECT review_id, record_create_timestamp, "
    + squeeze_sql("replace(review_text, chr(10), '')") + " AS review_text FROM review_versions")

PARSE_REVIEW_DATES_SQL = (
    "SELECT review_id, record_create_timestamp, " + parse_date_sql("_ta") + " AS added_at, "
    + parse_date_sql("_tu") + " AS updated_at FROM (SELECT *, "
    "string_split(" + squeeze_sql("review_added_date") + ", ' ') AS _ta, "
    "string_split(" + squeeze_sql("review_updated_date") + ", ' ') AS _tu FROM review_versions)")

REVIEW_DATE_QUARANTINE_SQL = (
    "SELECT review_id, record_create_timestamp, review_added_date, review_updated_date, "
    "CASE WHEN a AND u THEN 'both' WHEN a THEN 'added' ELSE 'updated' END AS failed FROM ("
    "SELECT *, (review_added_date IS NOT NULL AND " + parse_date_sql("_ta") + " IS NULL) AS a, "
    "(review_updated_date IS NOT NULL AND " + parse_date_sql("_tu") + " IS NULL) AS u FROM ("
    "SELECT *, string_split(" + squeeze_sql("review_added_date") + ", ' ') AS _ta, "
    "string_split(" + squeeze_sql("review_updated_date") + ", ' ') AS _tu FROM "
    + latest_sql("review_versions", "review_id") + ")) WHERE a OR u")
