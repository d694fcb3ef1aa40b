"""Warehouse tables stored as versioned Parquet folders.

Each table lives under ``<root>/<name>/`` with one folder per write
(``v00000001-<token>``).  A write always goes to a new folder and counts only
when Spark's job commit has written its ``_SUCCESS`` marker, so a failed or
interrupted write (a lost executor, a killed job) changes nothing and readers
never see half a table.

A folder holds the whole table, or the rows of one merge: these are named for
the merge's key (``v00000002-<token>-by-author_id``).  Reading takes the last whole
version and replaces the keys merged since, so a small batch writes its own size
and not the table's.  Once the merges outgrow ``MERGED_SHARE`` of the table, the next
one writes it whole.

Nothing is ever deleted: replacing a table adds a version.  A replayed
streaming batch writes its version number again in a new folder; the newest
committed folder of a number counts.  One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.merge import last_merge, upsert
from shelfwise.session import run_dir

_VERSION = re.compile(r"^v(\d{8})-[0-9a-f]+(?:-by-(\w+))?$")
# Bytes in merges, as a share of the last whole version, above which a merge writes the table whole.
MERGED_SHARE = 0.5


class Warehouse:
    """A folder of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (metadata only, on the driver) -----------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def path_exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _bytes(self, path: str) -> int:
        fs, hpath = self._fs(path)
        return fs.getContentSummary(hpath).getLength()

    def _committed(self, name: str) -> list[tuple[int, int, str]]:
        """(version, commit time, folder) of every committed version, oldest first."""
        fs, base = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        jvm = self.spark._jvm
        found = []
        for status in fs.listStatus(base):
            folder = status.getPath().getName()
            m = _VERSION.match(folder)
            if not (m and status.isDirectory()):
                continue
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append((int(m.group(1)), fs.getFileStatus(marker).getModificationTime(),
                              folder))
        return sorted(found)

    def _parts(self, name: str) -> tuple[str | None, list[str], str | None]:
        """The last whole version's folder, those of the merges since, and the merges' key."""
        whole, merges, key = None, [], None
        for folder in {number: folder for number, _, folder in self._committed(name)}.values():
            path, merged_by = f"{self.root}/{name}/{folder}", _VERSION.match(folder).group(2)
            if merged_by:
                merges.append(path)
                key = merged_by
            else:
                whole, merges, key = path, [], None
        return whole, merges, key

    # -- public API ----------------------------------------------------------
    def current_version(self, name: str) -> int | None:
        """The number of the last committed write."""
        committed = self._committed(name)
        return committed[-1][0] if committed else None

    def versions(self, name: str) -> list[str]:
        """Folders of all committed versions, oldest first."""
        return [f"{self.root}/{name}/{folder}" for _, _, folder in self._committed(name)]

    def exists(self, name: str) -> bool:
        return self._parts(name)[0] is not None

    def path(self, name: str) -> str:
        """Folder of the last whole version (format-agnostic)."""
        whole = self._parts(name)[0]
        if whole is None:
            raise FileNotFoundError(f"warehouse table {name!r} does not exist under {self.root}")
        return whole

    def new_version_path(self, name: str, version: int | None = None) -> str:
        """A fresh folder for the table's next (or the given) version."""
        if version is None:
            version = (self.current_version(name) or 0) + 1
        return f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex[:12]}"

    def read(self, name: str) -> DataFrame:
        """The table as of its last committed write."""
        table = self.spark.read.parquet(self.path(name))
        _, merges, key = self._parts(name)
        if not merges:
            return table
        merged = self.spark.read.schema(table.schema).parquet(*merges)
        if len(merges) > 1:
            number = F.regexp_extract("_metadata.file_path", r"/v(\d{8})-[^/]*/[^/]*$", 1)
            merged = last_merge(merged.withColumn("_merge", number), key, "_merge")
        return upsert(table, merged, key)

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(name) if self.exists(name) else self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame, version: int | None = None,
                partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's next (or the given) version."""
        path = self.new_version_path(name, version)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to the table, creating it if absent.

        Appending adds files next to the current ones and removes nothing; a table
        with merges is written whole first.  Unlike ``replace`` it is not
        all-or-nothing: a failed append can leave part of its rows behind, so use
        ``replace`` where that matters.
        """
        whole, merges, _ = self._parts(name)
        if whole is None:
            return self.replace(name, df)
        path = self.compact(name) if merges else whole
        df.write.mode("append").parquet(path)
        return path

    def upsert(self, name: str, staged: DataFrame, key: str, schema: T.StructType) -> str:
        """Merge ``staged`` into the table by ``key``; staged rows win.

        Writes the staged rows alone, or the whole table if earlier merges have
        outgrown ``MERGED_SHARE`` of it or were made by another key.
        """
        staged = staged.select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))
        whole, merges, merged_by = self._parts(name)
        if whole is None:
            # Nothing stored yet: the merge is the staged batch itself.
            return self.replace(name, staged)
        if merges and (merged_by != key or sum(map(self._bytes, merges)) > MERGED_SHARE * self._bytes(whole)):
            return self.replace(name, upsert(self.read(name), staged, key))
        path = f"{self.new_version_path(name)}-by-{key}"
        staged.write.parquet(path)
        return path

    def compact(self, name: str) -> str:
        """Write the table whole, so that reading it merges nothing."""
        return self.replace(name, self.read(name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and read it back, so that later steps don't compute it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """Save ``df`` as catalog table ``table`` at ``path``, bucketed and sorted on ``key``.

    Two tables bucketed on the same key with the same bucket count join
    bucket by bucket, with no shuffle.  Returns the table as read back.
    """
    (df.write.bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def write_spread(df: DataFrame, path: str, files: int) -> DataFrame:
    """Write ``df`` spread evenly over ``files`` files (round-robin) and read it back."""
    df.repartition(files).write.parquet(path)
    return df.sparkSession.read.parquet(path)
