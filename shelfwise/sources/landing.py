"""The landing zone: which files count, and copying them to the working zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import ALLOWED_FILE_NAMES, SPECS


def list_landing_zone(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the files under ``landing_path`` (recursively), reading no content.

    Gives ``file_id``, ``path``, ``size_bytes`` and ``modified_at`` (wall clock).
    The id is a hash of the file's path as the file sources' metadata write it,
    so it equals the id that a reader of the file's rows gets.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(landing_path)
            .select(F.xxhash64(F.col("_metadata.file_path")).alias("file_id"), "path", F.col("length").alias("size_bytes"),
                    F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))


def landing_manifest(files: DataFrame, allowed: dict[str, str] | None = None) -> DataFrame:
    """Keep files whose name (path after the last slash) is exactly allowed.

    ``allowed`` maps a file name to its entity; case, suffixes and extra
    characters matter.  Adds ``file_name`` and ``entity``.
    """
    allowed = ALLOWED_FILE_NAMES if allowed is None else allowed
    names = F.create_map(*[x for name, entity in allowed.items()
                           for x in (F.lit(name), F.lit(entity))])
    file_name = F.substring_index(F.col("path"), "/", -1)
    out = (files.withColumn("file_name", file_name)
           .withColumn("entity", F.try_element_at(names, F.col("file_name")))
           .where(F.col("entity").isNotNull()))
    front = [c for c in ("file_id", "path") if c in files.columns]
    rest = [c for c in files.columns if c not in front]
    return out.select(*front, "file_name", "entity", *rest)


def allow_listed_rows(manifest: DataFrame, versions: DataFrame, entity: str) -> DataFrame:
    """Version rows whose ``file_id`` is an allow-listed file of ``entity``."""
    files = manifest.where(F.col("entity") == entity).select("file_id")
    return versions.join(files, on="file_id", how="left_semi")


def landing_ingest(manifest: DataFrame, versions: dict[str, DataFrame],
                   working_dir: str) -> DataFrame:
    """Copy each present entity's allow-listed rows into the working zone.

    The working zone is a folder of versioned tables (``Warehouse``): an
    entity with an allow-listed file gets a new version that replaces its
    earlier copy once committed; other entities and the landing zone are
    untouched.  Returns one row per present entity: ``entity``, ``files`` and
    ``rows`` copied (counted from the written copies).
    """
    from shelfwise.sources.tables import Warehouse
    spark = manifest.sparkSession
    working = Warehouse(spark, working_dir)
    file_counts = {r["entity"]: r["files"] for r in
                   manifest.groupBy("entity").agg(F.count(F.lit(1)).alias("files")).collect()}
    parts = []
    for entity in SPECS:
        if not file_counts.get(entity):
            continue
        working.replace(entity, allow_listed_rows(manifest, versions[entity], entity))
        parts.append(working.read(entity).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(entity).alias("entity"),
                             F.lit(file_counts[entity]).cast("long").alias("files"), "rows"))
    if not parts:
        return spark.createDataFrame([], "entity string, files bigint, rows bigint")
    return reduce(DataFrame.unionByName, parts)


def read_landed_csv(spark: SparkSession, landing_path: str,
                    allowed: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The landing zone as the load jobs take it: a file listing and, per
    entity, the version rows of its allow-listed CSV files.

    Files are found recursively by exact name.  Each file's id is a 64-bit
    hash of its path, carried by the listing and by every row read from the
    file (through the file source's ``_metadata.file_path``), so rows can be
    matched to the manifest without reading any file twice.  Fields follow
    the landing convention: an empty field is null.  Columns are bound by name; a
    missing column, or a value that isn't of its declared type, fails the load.
    Quoted fields may span lines, so each file is read by one task.
    """
    from shelfwise.sources.csv import bind_by_name, reader_options, text_schema
    allowed = ALLOWED_FILE_NAMES if allowed is None else allowed
    files = list_landing_zone(spark, landing_path)
    versions = {}
    for file_name, entity in allowed.items():
        spec = SPECS[entity]
        rows = (
            spark.read.schema(text_schema(spec.landed_schema)).options(**reader_options(None)).option("header", "false").option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", file_name)
            .csv(landing_path)
            .withColumn("file_id", F.xxhash64(F.col("_metadata.file_path"))))
        versions[entity] = bind_by_name(rows, spec.landed_schema)
    return files.select("file_id", "path", "size_bytes", "modified_at"), versions
