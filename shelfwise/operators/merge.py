"""Replace-by-key merge of a staged batch into a stored table.

Staged rows always win: no timestamps are compared, so an older staged row
replaces a newer stored one, and every staged row is kept, repeats included.
Applying the same staged batch twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delete_matching(target: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Target rows whose key no staged row carries (a null key matches nothing).

    An anti join ignores repeats among the staged keys.  They are not made
    distinct first: both sides then come straight from the join's own shuffle,
    which lets adaptive execution split a skewed target partition.
    """
    staged_keys = staged.select(key).where(F.col(key).isNotNull())
    return target.join(staged_keys, on=key, how="left_anti")


def append_rows(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    return target.unionByName(staged)


def upsert(target: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Every staged row plus every target row whose key is not staged."""
    columns = target.columns
    return append_rows(delete_matching(target, staged, key).select(*columns),
                       staged.select(*columns))


def last_merge(staged: DataFrame, key: str, merge: str) -> DataFrame:
    """What several staged batches leave when merged in the order of their ``merge`` column.

    Each key has the rows of the last batch that holds it; rows without a key all stay.
    """
    last = staged.groupBy(key).agg(F.max(merge).alias("_last"))
    return (staged.join(last, on=key, how="left")
            .where(F.col("_last").isNull() | (F.col(merge) == F.col("_last"))).select(*staged.columns).drop(merge))
