"""Operators over versioned rows: many landed versions per natural key.

A key's latest version is every row at the key's greatest version timestamp.
Ties and exact copies all survive, so the key may repeat after selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.schemas import VERSION_COLUMN


def latest_by_key(df: DataFrame, key: str, version: str = VERSION_COLUMN) -> DataFrame:
    """Keep every row at its key's maximum version; null key or version drops.

    Planned as a partial aggregate of ``max(version)`` per key (combined map
    side, so a hot key costs one row per map task) and a left-semi join on key
    and version.  With the version among the join keys both sides are shuffled
    for the join itself, so a key's versions lie in different partitions and
    adaptive execution can split a partition that is still too large.
    """
    present = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    maxima = present.groupBy(key).agg(F.max(version).alias("_latest")).withColumnRenamed(
        key, "_key")
    return present.join(maxima, (F.col(key) == F.col("_key"))
                        & (F.col(version) == F.col("_latest")), how="left_semi")


def max_version_by_key(df: DataFrame, key: str, version: str = VERSION_COLUMN) -> DataFrame:
    """Per non-null key: ``latest_version``, ``versions`` and ``rows_at_latest``.

    ``versions`` counts rows, repeats and null versions included;
    ``rows_at_latest`` counts rows at the latest version (0 when all are null).
    """
    keyed = df.where(F.col(key).isNotNull()).select(key, version)
    per_version = keyed.groupBy(key, version).agg(F.count(F.lit(1)).alias("n"))
    return (per_version.groupBy(key).agg(
        F.max(version).alias("latest_version"),
        F.sum("n").alias("versions"),
        F.max_by("n", F.when(F.col(version).isNotNull(), F.col(version))).alias("at_latest"))
        .select(key, "latest_version", "versions",
                F.coalesce(F.col("at_latest"), F.lit(0)).cast("long").alias("rows_at_latest")))


def version_depth_histogram(df: DataFrame, key: str) -> DataFrame:
    """How many keys have exactly ``versions`` rows (null keys left out)."""
    depth = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return depth.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))


def row_digest(columns: list[str]) -> Column:
    """A 256-bit digest of a row; nulls and the borders between columns count."""
    return F.sha2(F.to_json(F.array(*(F.col(c).cast("string") for c in columns))), 256)


def latest_version_ties(df: DataFrame, key: str, version: str = VERSION_COLUMN,
                        ignore: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Keys keeping more than one row after latest-version selection.

    ``distinct_at_latest`` compares the kept rows on every column except
    ``ignore`` (nulls equal); ``conflict`` flags keys whose kept rows differ.
    Rows are compared by digest, so no text is shuffled.
    """
    compared = row_digest([c for c in df.columns if c not in ignore])
    kept = latest_by_key(df.select(key, version, compared.alias("_row")), key, version)
    per_row = kept.groupBy(key, version, "_row").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(key).agg(
        F.max(version).alias("latest_version"),
        F.sum("n").alias("rows_at_latest"),
        F.count(F.lit(1)).alias("distinct_at_latest"))
        .where(F.col("rows_at_latest") > 1)
        .select(F.col(key).alias("key_value"), "latest_version",
                F.col("rows_at_latest").cast("long"),
                F.col("distinct_at_latest").cast("long"),
                (F.col("distinct_at_latest") > 1).alias("conflict")))


def null_key_rows(df: DataFrame, key: str, version: str = VERSION_COLUMN) -> DataFrame:
    """Rows that can never be a latest version: null key, null version or both."""
    key_null, version_null = F.col(key).isNull(), F.col(version).isNull()
    return (df.where(key_null | version_null)
            .select("file_id", F.col(key).alias("key_value"), version,
                    F.when(key_null & version_null, "both")
                     .when(key_null, "null key").otherwise("null version").alias("reason")))


def validity_intervals(df: DataFrame, key: str, version: str = VERSION_COLUMN) -> DataFrame:
    """Add ``valid_from``, ``valid_to`` and ``is_current`` to every version row.

    ``valid_to`` is the least version of the same key greater than the row's
    own; rows tied on a version share it.  The next version is found from the
    distinct ``(key, version)`` pairs in two levels so that no task has to
    sort all versions of one key: within each (key, day) the next version
    comes from a window over that day only; the last version of a day takes
    the first version of the key's next day with versions, found by a window
    over one row per (key, day).
    """
    day = F.date_trunc("day", F.col(version))
    versions = df.select(key, version).distinct().withColumn("_day", day)
    within = versions.withColumn(
        "_next_in_day", F.lead(version).over(Window.partitionBy(key, "_day").orderBy(version)))
    days = (versions.groupBy(key, "_day").agg(F.min(version).alias("_first"))
            .withColumn("_next_day_first",
                        F.lead("_first").over(Window.partitionBy(key).orderBy("_day")))
            .drop("_first"))
    nxt = (within.join(days, on=[key, "_day"], how="inner")
           .select(key, version,
                   F.coalesce("_next_in_day", "_next_day_first").alias("valid_to")))
    return (df.join(nxt, on=[key, version], how="inner")
            .withColumn("valid_from", F.col(version))
            .withColumn("is_current", F.col("valid_to").isNull()))


def version_as_of(moments: DataFrame, versions: DataFrame, key: str, at: str, version: str = VERSION_COLUMN) -> DataFrame:
    """For each distinct ``(key, at)`` of ``moments``, the key's greatest version not after it.

    Returns ``key``, ``at`` and ``as_of``, null where no version is that early.  Moments and
    versions are merged in time order within each (key, day); the last version of earlier
    days comes from one row per (key, day).  So no moment meets more than one version,
    and the moments of a hot key spread over as many tasks as it has days.
    """
    day = F.date_trunc("day", "_at")
    points = (versions.select(key, F.col(version).alias("_at"), F.col(version).alias("_version"))
              .unionByName(moments.select(key, F.col(at).alias("_at"), F.lit(None).cast("timestamp_ntz").alias("_version")))
              .where(F.col(key).isNotNull() & F.col("_at").isNotNull())
              .groupBy(key, "_at").agg(F.max("_version").alias("_version")).withColumn("_day", day))
    today = Window.partitionBy(key, "_day").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (points.groupBy(key, "_day").agg(F.max("_version").alias("_last"))
            .withColumn("_before", F.max("_last").over(earlier)).drop("_last"))
    return (points.withColumn("_today", F.max("_version").over(today)).join(days, [key, "_day"])
            .select(key, F.col("_at").alias(at), F.coalesce("_today", "_before").alias("as_of")))


def late_arrivals(rows: DataFrame, files: DataFrame, key: str,
                  version: str = VERSION_COLUMN) -> DataFrame:
    """Rows older than a version of the same key that landed in an earlier file.

    ``files`` holds ``file_id`` and ``modified_at``; files are ordered by
    ``(modified_at, file_id)``.  ``newer_seen`` is the greatest version of the
    key among rows of earlier files.  Each file is first reduced to one row per
    key with its maximum version.  The running maximum then works in two
    levels so no task sorts every file of one key: a window over the key's
    files of the same landing day, and a window over one row per (key, day)
    carrying the maximum of all earlier days.
    """
    present = rows.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    ordered = present.join(files.select("file_id", "modified_at"), "file_id", "inner")
    per_file = (ordered.groupBy(key, "modified_at", "file_id")
                .agg(F.max(version).alias("_file_max"))
                .withColumn("_day", F.date_trunc("day", "modified_at")))
    earlier_same_day = (Window.partitionBy(key, "_day").orderBy("modified_at", "file_id")
                        .rowsBetween(Window.unboundedPreceding, -1))
    within = per_file.withColumn("_seen_today", F.max("_file_max").over(earlier_same_day))
    earlier_days = (Window.partitionBy(key).orderBy("_day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    days = (per_file.groupBy(key, "_day").agg(F.max("_file_max").alias("_day_max"))
            .withColumn("_seen_before", F.max("_day_max").over(earlier_days))
            .drop("_day_max"))
    seen = (within.join(days, on=[key, "_day"], how="inner")
            .select(key, "modified_at", "file_id",
                    F.greatest("_seen_today", "_seen_before").alias("newer_seen")))
    return (ordered.join(seen, on=[key, "modified_at", "file_id"], how="inner")
            .where(F.col("newer_seen") > F.col(version))
            .select(key, "file_id", version, "newer_seen"))
