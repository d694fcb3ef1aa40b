"""Reading a query result from an external database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, query: str, names: list[str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` inside the database and return its result as a DataFrame.

    With ``partition_column`` and bounds the result is fetched by
    ``num_partitions`` tasks in parallel, each reading one range of the
    column, instead of one connection pulling everything.  ``names`` renames
    the result columns.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        df = reader.option("query", query).load()
    else:
        df = (reader.option("dbtable", f"({query}) AS shelfwise_query")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions)).load())
    return df.toDF(*names) if names else df
