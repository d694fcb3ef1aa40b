"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import stored


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node: ``node``, ``component``.

    ``links`` has two bigint columns ``a`` and ``b``.  Each round maps every node
    to the neighbour (or itself) that comes first in a random order and applies
    the map to the links, so the graph shrinks by a constant share a round and
    nothing is gathered in one place.  A node that is linked only to itself is
    not listed.
    """
    steps = []
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "links")
    all_links = links
    for step in range(max_rounds):
        if links.isEmpty():
            break
        a, b = (F.struct(F.xxhash64(x, F.lit(step)).alias("order"), F.col(x).alias("node")) for x in "ab")
        both = links.union(links.select("b", "a")).select("a", F.least(a, b).alias("first"))
        chosen = stored(both.groupBy("a").agg(F.min("first").alias("first")).select("a", F.col("first.node").alias("to")),
                        "contraction")
        steps.append(chosen)
        left, right = chosen.toDF("a", "a_to"), chosen.toDF("b", "b_to")
        moved = links.join(left, "a").join(right, "b").where("a_to <> b_to")
        links = stored(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                       .distinct(), "links")
    else:
        raise RuntimeError(f"components not found within {max_rounds} rounds")
    labels = all_links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    for chosen in steps:
        labels = (labels.join(chosen.toDF("label", "to"), "label", "left")
                  .select("node", F.coalesce("to", "label").alias("label")))
    labels = stored(labels, "labels")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
