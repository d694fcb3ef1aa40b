"""The daily run: load what has landed since the last run, then refresh the marts.

Each load writes only the rows that it brings, with their landing day, and last of all
the list of its files.  Loads whose list is missing don't count, so a run that stops
half-way changes nothing, and the next one takes the same files again.  Landing days apply
in order: a key has the rows of the last day that delivered it, even if an earlier day
had newer ones.  That is decided on reading, so many days load in one pass, and a day
can be withdrawn afterwards.

All tables lie in one ``Warehouse`` folder: ``loaded_files``, ``withdrawn_days`` and,
below ``landed``, each load's rows by entity.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.versions import row_digest
from shelfwise.plans import marts as M
from shelfwise.plans.load import LANDING_MANIFEST_SQL, landed_versions
from shelfwise.plans.marts import MART_ORDER, WINDOW_END, WINDOW_START, refresh_marts
from shelfwise.plans.transforms import clean_latest, conform
from shelfwise.schemas import SPECS, VERSION_COLUMN
from shelfwise.session import run_dir, source_table, tables_root
from shelfwise.sources.landing import landing_manifest
from shelfwise.sources.tables import Warehouse

DAY = "landing_day"


def _last(rows: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """Every row at the greatest ``order`` of its group, ties and copies included."""
    last = rows.groupBy(*by).agg(F.max(F.struct(*order)).alias("_last")).select(*by, *(F.col(f"_last.{c}").alias(c) for c in order))
    return rows.join(last, [*by, *order], "left_semi")


def load_landed_days(files: DataFrame, versions: dict[str, DataFrame], warehouse: Warehouse) -> int:
    """Load the allow-listed files that no earlier run has loaded; returns their number.

    ``files`` lists the landing zone, ``versions`` has the landed rows by entity.  A
    file's landing day is the date of its ``modified_at``.
    """
    spark = files.sparkSession
    new = landing_manifest(files).select("file_id", "entity", F.to_date("modified_at").alias(DAY))
    loaded = warehouse.versions("loaded_files")
    if loaded:
        new = new.join(spark.read.parquet(*loaded).select("file_id"), "file_id", "left_anti")
    path = run_dir(spark, "new-files")
    new.write.parquet(path)
    new = spark.read.parquet(path)
    counts = {r["entity"]: r["count"] for r in new.groupBy("entity").count().collect()}
    if not counts:
        return 0
    log = warehouse.new_version_path("loaded_files")
    for entity in counts:
        spec = SPECS[entity]
        rows = (versions[entity].where(F.col(spec.key).isNotNull() & F.col(VERSION_COLUMN).isNotNull())
                .join(new.where(F.col("entity") == entity).select("file_id", DAY), "file_id"))
        latest = clean_latest(spec, _last(rows, [spec.key, DAY], [VERSION_COLUMN]))
        latest.select(*(F.col(f.name).cast(f.dataType) for f in spec.schema.fields), DAY).write.parquet(_landed(warehouse, entity, log))
    new.write.parquet(log)
    return sum(counts.values())


def _landed(warehouse: Warehouse, entity: str, log: str) -> str:
    return f"{warehouse.root}/landed/{entity}/{log.rsplit('/', 1)[-1]}"


def landed_rows(warehouse: Warehouse, entity: str) -> DataFrame:
    """Rows that each landing day brought, with ``landing_day``; withdrawn days are left out."""
    spark, schema = warehouse.spark, T.StructType([*SPECS[entity].schema.fields, T.StructField(DAY, T.DateType())])
    paths = [p for p in (_landed(warehouse, entity, log) for log in warehouse.versions("loaded_files")) if warehouse.path_exists(p)]
    rows = spark.read.parquet(*paths) if paths else spark.createDataFrame([], schema)
    if warehouse.exists("withdrawn_days"):
        rows = rows.join(F.broadcast(warehouse.read("withdrawn_days")), DAY, "left_anti")
    return rows


def current_table(warehouse: Warehouse, entity: str) -> DataFrame:
    """The warehouse table of ``entity``: for each key, the rows of the last day that delivered it."""
    spec = SPECS[entity]
    return conform(_last(landed_rows(warehouse, entity), [spec.key], [DAY, VERSION_COLUMN]), spec)


def mart_rows(marts: Warehouse) -> DataFrame:
    """The rows of all six marts in one form: ``mart``, ``id``, ``label``, ``review_count``, ``mean_rating``."""
    def rows(name: str) -> DataFrame:
        mart = marts.read(name)

        def first(kind: str, *columns: str):
            return F.coalesce(*(F.col(c) for c in columns if c in mart.columns), F.lit(None)).cast(kind)

        return mart.select(F.lit(name).alias("mart"), first("long", "author_id", "book_id").alias("id"), first("string", "name", "title").alias("label"),
                           first("long", "review_count").alias("review_count"),
                           first("double", "average_review_rating", "average_reviews_rating").alias("mean_rating"))

    return reduce(DataFrame.unionByName, map(rows, MART_ORDER))


def daily_run(files: DataFrame, versions: dict[str, DataFrame], warehouse: Warehouse, marts: Warehouse,
              start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """Load all landing days not loaded yet and write the six marts anew; returns the marts' rows.

    Raises ``EmptyTableError`` naming the first empty warehouse table or top-ten mart.
    A run without new files gives the same marts again.
    """
    load_landed_days(files, versions, warehouse)
    tables = {entity: current_table(warehouse, entity) for entity in SPECS}
    # The marts read the reviews several times, but few of their columns.
    path = run_dir(warehouse.spark, "current-reviews")
    tables["reviews"].select("review_id", "author_id", "book_id", "review_rating", VERSION_COLUMN).write.parquet(path)
    tables["reviews"] = warehouse.spark.read.parquet(path)
    refresh_marts(tables, marts, start, end)
    return mart_rows(marts)


def key_states(warehouse: Warehouse, entity: str) -> DataFrame:
    """What each day made of each key it delivered: ``key_value``, ``landing_day``, ``version`` and ``state``.

    Two states are equal if the key's rows are, in any order.  Equal rows are counted before
    a key's rows are put together.
    """
    spec = SPECS[entity]
    rows = _last(landed_rows(warehouse, entity), [spec.key, DAY], [VERSION_COLUMN])
    return (rows.groupBy(F.col(spec.key).alias("key_value"), DAY, F.col(VERSION_COLUMN).alias("version"), row_digest(spec.columns).alias("row"))
            .agg(F.count("*").alias("n")).groupBy("key_value", DAY, "version")
            .agg(F.sort_array(F.collect_list(F.struct("row", "n"))).alias("state")))


def change_feed(warehouse: Warehouse, feed: Warehouse) -> DataFrame:
    """What each landing day changed: one row per day, entity and key whose stored rows differ after it.

    The new rows of these keys are written to ``feed``, a table for each entity with a folder for each day.
    """
    parts = []
    for entity, spec in SPECS.items():
        in_order = Window.partitionBy("key_value").orderBy(DAY)
        changes = (key_states(warehouse, entity).withColumn("before", F.lag(F.struct("state", "version")).over(in_order))
                   .where("before IS NULL OR before.state <> state")
                   .select(DAY, F.lit(entity).alias("entity"), "key_value", F.when(F.col("before").isNull(), "inserted").otherwise("updated").alias("change"),
                           F.col("before.version").alias("version_before"), F.col("version").alias("version_after")))
        path = run_dir(warehouse.spark, f"changes-{entity}")
        changes.write.parquet(path)
        changes = warehouse.spark.read.schema(changes.schema).parquet(path)
        changed = changes.select(F.col("key_value").alias(spec.key), DAY, F.col("version_after").alias(VERSION_COLUMN))
        feed.replace(entity, landed_rows(warehouse, entity).join(changed, changed.columns, "left_semi"), partition_by=[DAY])
        parts.append(changes)
    return reduce(DataFrame.unionByName, parts)


def withdraw_day(warehouse: Warehouse, day: dt.date | None) -> DataFrame:
    """Take a faulty landing day out of the warehouse; returns the keys whose stored rows change.

    Its keys get back the rows they would have without it.  Its files count as loaded, so no later run
    brings them back.  Withdrawing a day again, or None, changes nothing.
    """
    parts = []
    for entity in SPECS:
        newest_first = Window.partitionBy("key_value").orderBy(F.desc(DAY))
        parts.append(key_states(warehouse, entity)
                     .withColumn("next", F.lead(F.struct("state", "version")).over(newest_first)).withColumn("place", F.row_number().over(newest_first))
                     .where((F.col("place") == 1) & (F.col(DAY) == F.lit(day).cast("date"))).where("next IS NULL OR next.state <> state")
                     .select(F.lit(entity).alias("entity"), "key_value", F.when(F.col("next").isNull(), "removed").otherwise("restored").alias("change"),
                             F.col("version").alias("version_before"), F.col("next.version").alias("version_after")))
    changes = reduce(DataFrame.unionByName, parts)
    path = run_dir(warehouse.spark, "withdrawn-keys")
    changes.write.parquet(path)
    if day is not None:
        days = warehouse.spark.sql("SELECT cast(:day AS date) AS landing_day", args={"day": day})
        earlier = warehouse.read_or_empty("withdrawn_days", days.schema)
        warehouse.replace("withdrawn_days", earlier.union(days).distinct().coalesce(1))
    return warehouse.spark.read.schema(changes.schema).parquet(path)


def last_day_before(warehouse: Warehouse, cut: str) -> dt.date | None:
    """The last loaded landing day before ``cut``, withdrawn or not."""
    loaded = warehouse.versions("loaded_files")
    return warehouse.spark.read.parquet(*loaded).where(F.col(DAY) < F.lit(cut).cast("date")).agg(F.max(DAY)).first()[0] if loaded else None


# -- jobs ----------------------------------------------------------------------

def _warehouse(spark: SparkSession, source_dir: str, job: str) -> tuple[Warehouse, Warehouse]:
    """The lasting warehouse with all landed days loaded, and a folder for tables made from it."""
    root = tables_root(spark, job)
    warehouse = Warehouse(spark, f"{root}/daily_warehouse")
    load_landed_days(source_table(spark, source_dir, "landing_files"), landed_versions(spark, source_dir), warehouse)
    return warehouse, Warehouse(spark, f"{root}/change_feed")


def daily_run_catch_up_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landing day not loaded yet, refresh the six marts and return their rows."""
    root = tables_root(spark, "daily_run_catch_up")
    return daily_run(source_table(spark, source_dir, "landing_files"), landed_versions(spark, source_dir),
                     Warehouse(spark, f"{root}/daily_warehouse"), Warehouse(spark, f"{root}/marts"))


def warehouse_change_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys that each landing day changed, their new rows being written for other systems."""
    return change_feed(*_warehouse(spark, source_dir, "warehouse_change_feed"))


def withdraw_landing_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withdraw the last landing day before April 2024 and return the keys that change."""
    warehouse, _ = _warehouse(spark, source_dir, "withdraw_landing_day")
    return withdraw_day(warehouse, last_day_before(warehouse, "2024-04-01"))


# -- expected results as SQL (DuckDB dialect) over the landed tables, for the tests --

def last_day_sql(entity: str) -> str:
    """The landed rows of the last day that delivered each key."""
    spec = SPECS[entity]
    return (f"(SELECT v.* FROM {spec.versions_table} v JOIN ({LANDING_MANIFEST_SQL}) m ON v.file_id = m.file_id AND m.entity = '{entity}' "
            f"WHERE {spec.key} IS NOT NULL AND record_create_timestamp IS NOT NULL "
            f"QUALIFY m.modified_at::DATE = max(m.modified_at::DATE) OVER (PARTITION BY {spec.key}))")


def _mart_sql(name: str, sql: str) -> str:
    for entity in ("authors", "reviews", "books"):
        table = SPECS[entity].versions_table
        sql = sql.replace(f"FROM {table}", f"FROM {last_day_sql(entity).replace(f'FROM {table}', 'FROM "' + table + '"')}")
    key, label = ("author_id", "name") if "authors" in name else ("book_id", "title")
    mean = "average_review_rating" if "authors" in name else "average_reviews_rating"
    counted, rated = "average_rating" not in name, "review_count" not in name
    return (f"SELECT '{name}' AS mart, {key} AS id, {label} AS label, {'review_count' if counted else 'NULL::BIGINT'} AS review_count, "
            f"{f'{mean}::DOUBLE' if rated else 'NULL::DOUBLE'} AS mean_rating FROM ({sql})")


DAILY_RUN_CATCH_UP_SQL = " UNION ALL ".join(_mart_sql(name, getattr(M, f"{name.upper()}_SQL")) for name in MART_ORDER)
