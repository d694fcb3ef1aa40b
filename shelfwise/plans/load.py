"""The daily load: landing zone -> working zone -> processed -> staging -> warehouse.

Each stage is written before the next reads it, so a lost executor only
recomputes from the last written stage, and the warehouse switches to a new
table version only after its write has committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_review_text
from shelfwise.operators.merge import delete_matching
from shelfwise.operators.split import split_entities
from shelfwise.plans.marts import WINDOW_END, WINDOW_START
from shelfwise.plans.transforms import (PROCESSED_AUTHORS_SQL, PROCESSED_BOOKS_SQL,
                                        PROCESSED_USERS_SQL, process_entity)
from shelfwise.schemas import RAW_REVIEWS, REVIEWS, SPECS
from shelfwise.session import run_dir, source_table, tables_root
from shelfwise.sources.csv import (NULL_MARKER, csv_append, csv_load_typed, csv_scan_inferred,
                                   csv_sink, writer_options)
from shelfwise.sources.landing import landing_ingest, landing_manifest
from shelfwise.sources.tables import Warehouse, write_bucketed, write_spread

# Landing time that splits the landed files into a stored and a staged batch.
BATCH_CUT = "2024-04-01 00:00:00"
ENTITY_ORDER = ("authors", "books", "reviews", "users")


def load_warehouse(files: DataFrame, versions: dict[str, DataFrame], root: str,
                   warehouse: Warehouse, mode: str = "upsert") -> DataFrame:
    """Load the allow-listed landed files into ``warehouse``.

    ``files`` lists the landing zone (``file_id``, ``path``, ...);
    ``versions`` maps each entity to its landed version rows (with
    ``file_id``).  Stages are written under ``root``.  ``mode`` is ``upsert``
    (staged rows replace stored rows by key) or ``replace`` (the table becomes
    exactly the new batch).  An entity without an allow-listed file keeps its
    warehouse table untouched.  Errors propagate and fail the run.

    Returns per entity: ``landed_rows``, ``warehouse_rows``, ``warehouse_keys``.
    """
    spark = files.sparkSession
    # Each zone is a folder of versioned tables, so rerunning over the same
    # root adds versions instead of failing or deleting the last run's files.
    zones = Warehouse(spark, root)
    zones.replace("manifest", landing_manifest(files))
    manifest = zones.read("manifest")
    ingested = {r["entity"]: r["rows"] for r in
                landing_ingest(manifest, versions, f"{root}/working").collect()}
    working = Warehouse(spark, f"{root}/working")
    processed_zone = Warehouse(spark, f"{root}/processed")
    staging_zone = Warehouse(spark, f"{root}/staging")
    for entity in ENTITY_ORDER:
        if entity not in ingested:
            continue
        spec = SPECS[entity]
        processed_zone.replace(entity, process_entity(spec, working.read(entity)))
        # Typed staging table: the processed files loaded under the declared
        # schema (a type mismatch fails the load here, before the warehouse).
        staging_zone.replace(entity, spark.read.schema(spec.schema).parquet(
            processed_zone.path(entity)))
        staging = staging_zone.read(entity)
        if mode == "replace":
            warehouse.replace(entity, staging)
        else:
            warehouse.upsert(entity, staging, spec.key, spec.schema)
    parts = []
    for entity in ENTITY_ORDER:
        spec = SPECS[entity]
        table = warehouse.read_or_empty(entity, spec.schema)
        parts.append(table.agg(F.count(F.lit(1)).alias("warehouse_rows"),
                               F.count_distinct(spec.key).alias("warehouse_keys"))
                     .select(F.lit(entity).alias("entity"),
                             F.lit(ingested.get(entity, 0)).cast("long").alias("landed_rows"),
                             "warehouse_rows", "warehouse_keys"))
    return reduce(DataFrame.unionByName, parts)


def landed_versions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e: source_table(spark, source_dir, s.versions_table) for e, s in SPECS.items()}


def _cut(files: DataFrame, before: bool) -> DataFrame:
    cut = F.lit(BATCH_CUT).cast("timestamp_ntz")
    return files.where(F.col("modified_at") < cut if before else F.col("modified_at") >= cut)


def batch_versions(spark: SparkSession, source_dir: str, entity: str, before: bool) -> DataFrame:
    """Version rows of ``entity`` from files landed before (or at/after) the cut."""
    files = _cut(source_table(spark, source_dir, "landing_files"), before).select("file_id")
    rows = source_table(spark, source_dir, SPECS[entity].versions_table)
    return rows.join(files, on="file_id", how="left_semi")


# -- jobs ----------------------------------------------------------------------

def landing_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files whose name is exactly on the allow-list, with their entity."""
    return landing_manifest(source_table(spark, source_dir, "landing_files"))


def landing_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy allow-listed landed rows to a working zone; files and rows per entity."""
    root = tables_root(spark, "landing_ingest")
    manifest = landing_manifest(source_table(spark, source_dir, "landing_files"))
    return landing_ingest(manifest, landed_versions(spark, source_dir), f"{root}/working")


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily load into an empty warehouse; landed and warehouse counts per entity."""
    root = run_dir(spark, "load_warehouse")
    out = load_warehouse(source_table(spark, source_dir, "landing_files"),
                         landed_versions(spark, source_dir), f"{root}/run1",
                         Warehouse(spark, f"{root}/warehouse"))
    out.write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def load_warehouse_replace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First batch loaded by upsert, then the second batch in replace mode."""
    root = run_dir(spark, "load_warehouse_replace")
    files = source_table(spark, source_dir, "landing_files")
    versions = landed_versions(spark, source_dir)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    load_warehouse(_cut(files, True), versions, f"{root}/run1", warehouse, mode="upsert")
    out = load_warehouse(_cut(files, False), versions, f"{root}/run2", warehouse, mode="replace")
    out.write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary").select("entity", "warehouse_rows",
                                                          "warehouse_keys")


def _upsert_job(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    spec = SPECS[entity]
    warehouse = Warehouse(spark, run_dir(spark, f"upsert_{entity}"))
    warehouse.replace(entity, process_entity(spec, batch_versions(spark, source_dir, entity, True)))
    staged = process_entity(spec, batch_versions(spark, source_dir, entity, False))
    warehouse.upsert(entity, staged, spec.key, spec.schema)
    return warehouse.read(entity)


def upsert_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews stored before the batch cut merged with the later batch by key."""
    return _upsert_job(spark, source_dir, "reviews")


def upsert_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books stored before the batch cut merged with the later batch by key."""
    return _upsert_job(spark, source_dir, "books")


def upsert_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors stored before the batch cut merged with the later batch by key."""
    return _upsert_job(spark, source_dir, "authors")


def upsert_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users stored before the batch cut merged with the later batch by key."""
    return _upsert_job(spark, source_dir, "users")


def reviews_not_restaged_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored reviews whose key the later batch does not touch."""
    spec = SPECS["reviews"]
    target = process_entity(spec, batch_versions(spark, source_dir, "reviews", True))
    staged = process_entity(spec, batch_versions(spark, source_dir, "reviews", False))
    return delete_matching(target, staged, "review_id").select(
        "review_id", "record_create_timestamp", "review_rating")


def _csv_round_trip(spark: SparkSession, source_dir: str, entity: str, job: str) -> DataFrame:
    """Export the processed entity as a new CSV version and load it back typed."""
    spec = SPECS[entity]
    exports = Warehouse(spark, f"{tables_root(spark, job)}/exports")
    processed = process_entity(spec, source_table(spark, source_dir, spec.versions_table))
    name = f"processed_{entity}_csv"
    csv_sink(processed, exports.new_version_path(name))
    return csv_load_typed(spark, exports.path(name), spec.schema)


def stage_typed_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed reviews exported as CSV, then bulk-loaded into the typed staging table."""
    root = tables_root(spark, "stage_typed_reviews")
    loaded = _csv_round_trip(spark, source_dir, "reviews", "stage_typed_reviews")
    staging = Warehouse(spark, f"{root}/staging")
    staging.replace("staging_reviews", loaded)
    return staging.read("staging_reviews")


def processed_csv_export_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed books exported as headed CSV and read back typed."""
    return _csv_round_trip(spark, source_dir, "books", "processed_csv_export_books")


def csv_roundtrip_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed users written to CSV and read back typed, unchanged."""
    return _csv_round_trip(spark, source_dir, "users", "csv_roundtrip_users")


def csv_scan_inferred_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The processed books export read back with types inferred from its text."""
    spec = SPECS["books"]
    path = f"{run_dir(spark, 'csv_scan_inferred_books')}/processed_books_csv"
    csv_sink(process_entity(spec, source_table(spark, source_dir, spec.versions_table)), path)
    return csv_scan_inferred(spark, path, null_value=NULL_MARKER)


def bucketed_author_reviews(authors: DataFrame, reviews: DataFrame, root: str,
                            buckets: int, books: DataFrame | None = None,
                            users: DataFrame | None = None) -> DataFrame:
    """Write authors and reviews bucketed on ``author_id`` and join them back.

    Both tables get the same bucket count, so the join reads matching buckets
    side by side with no shuffle.  Books and users, which have no co-located
    partner, are spread evenly over ``buckets`` files instead.
    """
    prefix = "shelfwise_" + root.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    a = write_bucketed(authors, f"{prefix}_authors", "author_id", buckets, f"{root}/authors")
    r = write_bucketed(reviews, f"{prefix}_reviews", "author_id", buckets, f"{root}/reviews")
    for entity, df in (("books", books), ("users", users)):
        if df is not None:
            write_spread(df, f"{root}/{entity}", buckets)
    return (r.select("review_id", "author_id", "review_rating")
            .join(a.select("author_id", "name"), on="author_id", how="inner")
            .select("review_id", "author_id", "name", "review_rating"))


def bucketed_author_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authors and reviews written bucketed on author_id and joined back."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = landed_versions(spark, source_dir)
    return bucketed_author_reviews(
        process_entity(SPECS["authors"], versions["authors"]),
        process_entity(SPECS["reviews"], versions["reviews"]),
        run_dir(spark, "bucketed_author_reviews"), buckets,
        process_entity(SPECS["books"], versions["books"]),
        process_entity(SPECS["users"], versions["users"]))


def split_wide_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide feed projected into review rows."""
    return split_entities(source_table(spark, source_dir, "wide_records"))["reviews"]


def split_wide_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide feed projected into user rows."""
    return split_entities(source_table(spark, source_dir, "wide_records"))["users"]


def split_wide_books_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide feed projected into book rows (author id as the book's authors)."""
    return split_entities(source_table(spark, source_dir, "wide_records"))["books"]


def split_wide_authors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide feed projected into author rows."""
    return split_entities(source_table(spark, source_dir, "wide_records"))["authors"]


def wide_feed_to_landing(wide: DataFrame, landing_dir: str) -> DataFrame:
    """Append the wide feed's four projections to the landing CSV data sets.

    Review text is made one clean line first.  Returns per entity the rows
    appended and the distinct non-null keys among them, counted from the
    projections in one job.
    """
    parts = split_entities(wide)
    parts["reviews"] = parts["reviews"].withColumn("review_text",
                                                   clean_review_text("review_text"))
    stats = []
    for entity in ENTITY_ORDER:
        spec = SPECS[entity]
        csv_append(parts[entity], f"{landing_dir}/{spec.file_name}")
        stats.append(parts[entity].agg(F.count(F.lit(1)).alias("rows_appended"),
                                       F.count_distinct(spec.key).alias("distinct_keys"))
                     .select(F.lit(entity).alias("entity"), "rows_appended", "distinct_keys"))
    return reduce(DataFrame.unionByName, stats)


def wide_feed_to_landing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the wide feed into the landing CSV sets; rows and keys per entity."""
    root = run_dir(spark, "wide_feed_to_landing")
    out = wide_feed_to_landing(source_table(spark, source_dir, "wide_records"), f"{root}/landing")
    out.write.parquet(f"{root}/summary")
    return spark.read.parquet(f"{root}/summary")


def append_batches(rows: DataFrame, path: str, batch_column: str) -> None:
    """Append each batch of ``rows`` to the CSV data set at ``path``.

    Every batch lands in its own ``<batch_column>=<value>`` folder, so the
    batch column itself is not written and each written file carries its own
    header.  An empty batch writes nothing and earlier files are never
    touched.  All batches go out in one job.  Rows are gathered by batch first: a small batch
    is one file, a large one is split among tasks.
    """
    (rows.hint("rebalance", batch_column).write.mode("append").options(**writer_options(NULL_MARKER))
     .partitionBy(batch_column).csv(path))


def landing_order(files: DataFrame) -> DataFrame:
    """A name for each landing file, ``batch``, that sorts by landing time, then ``file_id``."""
    return files.select("file_id", F.concat_ws("-", F.date_format("modified_at", "yyyyMMdd'T'HHmmss.SSSSSS"),
                                               F.format_string("%020d", "file_id")).alias("batch"))


def append_review_batches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every landed batch (landing file) of raw reviews to the entity's
    growing CSV data set and read the data set back.

    The names of the batches' folders sort in landing order.  Rows whose file isn't listed come last.
    """
    path = f"{run_dir(spark, 'append_review_batches')}/reviews.csv"
    raw = source_table(spark, source_dir, "review_versions").select(
        *RAW_REVIEWS.fieldNames(), "file_id")
    batches = raw.join(landing_order(source_table(spark, source_dir, "landing_files")), "file_id", "left")
    append_batches(batches.select(*RAW_REVIEWS.fieldNames(), F.coalesce("batch", F.lit("unlisted")).alias("batch")), path, "batch")
    return csv_load_typed(spark, path, RAW_REVIEWS).select(*RAW_REVIEWS.fieldNames())


# -- caller-supplied SQL ---------------------------------------------------------

# Spark SQL text of the four lists, as a caller would supply them; {reviews},
# {authors} and {books} name the warehouse tables, :start and :end the window
# (timestamp text, cast in the statement).
MART_STATEMENTS = {
    "popular_authors_review_count": (
        "SELECT t.author_id, t.review_count, a.name, a.role, a.profile_url, a.average_rating, "
        "a.rating_count, a.text_review_count, a.record_create_timestamp FROM ("
        "SELECT author_id, count(review_id) AS review_count FROM {reviews} "
        "WHERE record_create_timestamp > CAST(:start AS TIMESTAMP_NTZ) "
        "AND record_create_timestamp < CAST(:end AS TIMESTAMP_NTZ) "
        "GROUP BY author_id ORDER BY review_count DESC, author_id ASC NULLS LAST LIMIT 10) t "
        "JOIN {authors} a ON a.author_id = t.author_id"),
    "popular_books_review_count": (
        "SELECT t.book_id, t.review_count, b.title FROM ("
        "SELECT book_id, count(review_id) AS review_count FROM {reviews} "
        "WHERE record_create_timestamp > CAST(:start AS TIMESTAMP_NTZ) "
        "AND record_create_timestamp < CAST(:end AS TIMESTAMP_NTZ) "
        "GROUP BY book_id ORDER BY review_count DESC, book_id ASC NULLS LAST LIMIT 10) t "
        "JOIN {books} b ON b.book_id = t.book_id"),
}


def run_sql(spark: SparkSession, statements: dict[str, str], params: dict,
            tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Run SQL statements in order with ``params`` bound as named parameters.

    ``tables`` are referenced in the statements as ``{name}``; each result is
    also available to later statements as ``{statement_name}``.
    """
    results: dict[str, DataFrame] = {}
    for name, statement in statements.items():
        results[name] = spark.sql(statement, args=params, **tables, **results)
    return results


def run_sql_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the caller-supplied mart statements; report each one's row count."""
    versions = landed_versions(spark, source_dir)
    tables = {e: process_entity(SPECS[e], versions[e]) for e in ("reviews", "authors", "books")}
    params = {"start": WINDOW_START, "end": WINDOW_END}
    results = run_sql(spark, MART_STATEMENTS, params, tables)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("statement"), "row_count") for name, df in results.items()])


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

LANDING_MANIFEST_SQL = (
    "SELECT file_id, path, file_name, CASE file_name " + " ".join(
        f"WHEN '{s.file_name}' THEN '{e}'" for e, s in SPECS.items())
    + " END AS entity, size_bytes, modified_at FROM (SELECT *, regexp_extract(path, '[^/]*$') "
    "AS file_name FROM landing_files) WHERE file_name IN ("
    + ", ".join(f"'{s.file_name}'" for s in SPECS.values()) + ")")


def _allow_listed_sql(entity: str, where: str = "TRUE") -> str:
    spec = SPECS[entity]
    return (f"(SELECT v.* FROM {spec.versions_table} v WHERE v.file_id IN (SELECT file_id FROM "
            f"({LANDING_MANIFEST_SQL}) m WHERE m.entity = '{entity}' AND {where}))")


LANDING_INGEST_SQL = (
    "SELECT entity, files, rows FROM (" + " UNION ALL ".join(
        f"SELECT '{e}' AS entity, (SELECT count(*) FROM ({LANDING_MANIFEST_SQL}) m WHERE "
        f"m.entity = '{e}') AS files, (SELECT count(*) FROM {_allow_listed_sql(e)}) AS rows"
        for e in ENTITY_ORDER) + ") WHERE files > 0")


def _processed_of(entity: str, rows_sql: str) -> str:
    spec = SPECS[entity]
    from shelfwise.plans import transforms as T
    base = {"authors": T.PROCESSED_AUTHORS_SQL, "books": T.PROCESSED_BOOKS_SQL,
            "users": T.PROCESSED_USERS_SQL, "reviews": T.PROCESSED_REVIEWS_SQL}[entity]
    return base.replace(f"FROM {spec.versions_table}", f"FROM {rows_sql}")


LOAD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, (SELECT count(*) FROM {_allow_listed_sql(e)}) AS landed_rows, "
    f"count(*) AS warehouse_rows, count(DISTINCT {SPECS[e].key}) AS warehouse_keys "
    f"FROM {_processed_of(e, _allow_listed_sql(e))} x" for e in ENTITY_ORDER)

_SECOND = f"m.modified_at >= TIMESTAMP '{BATCH_CUT}'"

LOAD_WAREHOUSE_REPLACE_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*) AS warehouse_rows, count(DISTINCT {SPECS[e].key}) AS "
    f"warehouse_keys FROM {_processed_of(e, _allow_listed_sql(e, _SECOND))} x"
    for e in ENTITY_ORDER)


def _batch_sql(entity: str, before: bool) -> str:
    op = "<" if before else ">="
    spec = SPECS[entity]
    return (f"(SELECT * FROM {spec.versions_table} WHERE file_id IN (SELECT file_id FROM "
            f"landing_files WHERE modified_at {op} TIMESTAMP '{BATCH_CUT}'))")


def _upsert_sql(entity: str) -> str:
    key = SPECS[entity].key
    target = _processed_of(entity, _batch_sql(entity, True))
    staged = _processed_of(entity, _batch_sql(entity, False))
    return (f"SELECT * FROM {staged} s UNION ALL SELECT * FROM {target} t WHERE t.{key} NOT IN "
            f"(SELECT {key} FROM {staged} s2)")


UPSERT_REVIEWS_SQL = _upsert_sql("reviews")
UPSERT_BOOKS_SQL = _upsert_sql("books")
UPSERT_AUTHORS_SQL = _upsert_sql("authors")
UPSERT_USERS_SQL = _upsert_sql("users")

REVIEWS_NOT_RESTAGED_SQL = (
    "SELECT review_id, record_create_timestamp, review_rating FROM "
    f"{_processed_of('reviews', _batch_sql('reviews', True))} t WHERE review_id NOT IN "
    f"(SELECT review_id FROM {_processed_of('reviews', _batch_sql('reviews', False))} s)")

STAGE_TYPED_REVIEWS_SQL = f"SELECT * FROM {_processed_of('reviews', 'review_versions')} x"
PROCESSED_CSV_EXPORT_BOOKS_SQL = f"SELECT * FROM {PROCESSED_BOOKS_SQL} x"
CSV_ROUNDTRIP_USERS_SQL = f"SELECT * FROM {PROCESSED_USERS_SQL} x"

BUCKETED_AUTHOR_REVIEWS_SQL = (
    "SELECT r.review_id, r.author_id, a.name, r.review_rating FROM "
    f"{_processed_of('reviews', 'review_versions')} r JOIN {PROCESSED_AUTHORS_SQL} a "
    "ON r.author_id = a.author_id")

SPLIT_WIDE_REVIEWS_SQL = "SELECT " + ", ".join(
    f.name for f in REVIEWS.fields) + " FROM wide_records"
SPLIT_WIDE_USERS_SQL = "SELECT " + ", ".join(SPECS["users"].columns) + " FROM wide_records"
SPLIT_WIDE_BOOKS_SQL = "SELECT " + ", ".join(
    "author_id AS authors" if c == "authors" else c for c in SPECS["books"].columns
) + " FROM wide_records"
SPLIT_WIDE_AUTHORS_SQL = "SELECT " + ", ".join(SPECS["authors"].columns) + " FROM wide_records"

WIDE_FEED_TO_LANDING_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, count(*) AS rows_appended, count(DISTINCT {SPECS[e].key}) AS "
    "distinct_keys FROM wide_records" for e in ENTITY_ORDER)

APPEND_REVIEW_BATCHES_SQL = "SELECT * EXCLUDE (file_id) FROM review_versions"
