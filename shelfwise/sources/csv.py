"""CSV sources and sinks with the loaders' conventions.

Files are UTF-8 with one header line, comma separators and double-quote
quoting with quotes doubled.  Quoted fields may span lines, so readers use
``multiLine`` (a file is then read by one task: scale by file count and keep
Parquet as the working format).  Nulls are written as the NUL character, so a
null and an empty string stay distinct: ``""`` reads back as ``''``.
Leading and trailing spaces are never trimmed.  Timestamps keep microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\u0000"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Reading also accepts a missing fraction (``2024-01-01 00:00:00``).
TIMESTAMP_READ_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def writer_options(null_value: str | None) -> dict[str, str]:
    options = {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "timestampFormat": TIMESTAMP_FORMAT,
        "lineSep": "\n",
    }
    if null_value is not None:
        options["nullValue"] = null_value
    return options


def reader_options(null_value: str | None) -> dict[str, str]:
    options = {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "encoding": "UTF-8",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_READ_FORMAT,
        "timestampFormat": TIMESTAMP_READ_FORMAT,
    }
    if null_value is not None:
        options["nullValue"] = null_value
    return options


def csv_sink(df: DataFrame, path: str, null_value: str | None = NULL_MARKER,
             mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV at ``path``.

    By default an existing ``path`` is an error: to replace an export, write
    a new version folder (``Warehouse.new_version_path``) so the earlier one
    stays readable until the new one has committed.
    """
    df.write.mode(mode).options(**writer_options(null_value)).csv(path)


def csv_append(df: DataFrame, path: str, null_value: str | None = NULL_MARKER) -> None:
    """Append ``df`` to a growing CSV data set.

    Every written part file carries its own header line; earlier files are
    left as they are, and an empty batch writes nothing at all.
    """
    if df.isEmpty():
        return
    csv_sink(df, path, null_value=null_value, mode="append")


def csv_load_typed(spark: SparkSession, path: str, schema: T.StructType,
                   null_value: str | None = NULL_MARKER) -> DataFrame:
    """Load headed CSV into declared types, failing on any malformed line.

    Columns are bound by name, in whatever order the files name them; all files
    of one load must have the same order.  A declared column that is missing, a
    column that is not declared, or a value that does not parse as its declared
    type fails the load.
    """
    options = reader_options(null_value)
    header = spark.read.options(**options).option("recursiveFileLookup", "true").csv(path).columns
    if header and set(header) != set(schema.fieldNames()):
        raise ValueError(f"{path} has columns {header}, declared are {schema.fieldNames()}")
    in_file = T.StructType([schema[name] for name in header]) if header else schema
    rows = (spark.read.schema(in_file).options(**options)
            .option("mode", "FAILFAST").option("enforceSchema", "false").csv(path))
    folders = [name for name in rows.columns if name not in header]  # columns that folder names hold
    return rows.select(*schema.fieldNames(), *(folders if header else []))


def text_schema(schema: T.StructType) -> T.StructType:
    """As many text columns as ``schema`` has, named by place; to be bound with ``bind_by_name``."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(schema))])


def bind_by_name(rows: DataFrame, schema: T.StructType, file_column: str = "file_id") -> DataFrame:
    """Give rows of headed CSV files, read as text with their header lines, their declared names and types.

    Every file names its columns in an order of its own.  A file without the declared
    columns and a value that isn't of its declared type fail the load.
    """
    values = F.array(*(F.col(f"_c{i}") for i in range(len(schema))))
    is_header = F.array_sort(values) == F.array(*map(F.lit, sorted(schema.fieldNames())))
    headers = rows.where(is_header).groupBy(file_column).agg(F.first(values).alias("_header"))
    has_header = F.when(F.col("_header").isNull(), F.raise_error(F.lit(
        f"a landed file doesn't have the columns {', '.join(schema.fieldNames())}"))).otherwise(F.lit(True))
    others = [c for c in rows.columns if not c.startswith("_c")]
    # One row a file: broadcast, so that the rows themselves aren't shuffled to meet it.
    return rows.where(~is_header).join(F.broadcast(headers), file_column, "left").where(has_header).select(
        *(F.element_at(values, F.array_position("_header", f.name).cast("int")).cast(f.dataType).alias(f.name) for f in schema.fields), *others)


def csv_scan_inferred(spark: SparkSession, path: str,
                      null_value: str | None = None) -> DataFrame:
    """Read headed CSV with column types inferred from the text."""
    return (spark.read.options(**reader_options(null_value))
            .option("inferSchema", "true").csv(path))
