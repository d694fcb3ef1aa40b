"""Mix sources to target weights.

Every source's documents are put in a random order; the mix takes whole passes
over them and then the first documents of one more pass, the last one in part, so
that the words taken meet the target.  A splitting tree deals the taken
documents to output shards: each node divides its exact counts by source between
two halves as a random draw without replacement would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import packed, stored
from shelfwise.session import source_table

WEIGHTS = (5, 2, 1)
BIN_BITS = 10  # a source is put in order in 2 ** BIN_BITS parts


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = 3) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``n_docs``, ``target``.

    ``sizes`` has ``source``, ``source_size`` and ``n_docs``.  Weights repeat over
    the sources by name, null last.  A target stops at ``most`` times the source's
    size and the excess goes to the others by weight: targets are the smaller of
    that limit and a common level times the weight.  Sources reach their limit in
    the order of limit by weight, so one pass over them finds the level.
    """
    place = F.row_number().over(W.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ratio = F.col("cap") / F.col("weight")
    before = W.orderBy(ratio, F.col("source").isNull(), "source").rowsBetween(W.unboundedPreceding, -1)
    total = W.partitionBy()
    return (sizes.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
            .withColumn("full", F.coalesce(F.sum("cap").over(before), F.lit(0)))
            .withColumn("open", F.sum("weight").over(total) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("level", (F.sum("source_size").over(total) - F.col("full")) / F.col("open"))
            # The first source whose limit is not reached fixes the level; after it the quotient only falls.
            .withColumn("level", F.max(F.when(ratio >= F.col("level"), F.col("level"))).over(total))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.col("level")))
            .select("source", "source_size", "n_docs", "target"))


# Draw for one source: how many of its `q` items are among `n` items drawn from `size`.
# The hypergeometric probabilities within eight standard deviations of the mean follow
# from each other by a ratio; `u` picks among them in proportion.
DRAW = """
transform(array(named_struct('q', {q}, 'n', {n}, 'size', {size}, 'u', {u})), d ->
transform(array(named_struct(
  'mean', d.n * (d.q / greatest(d.size, 1)),
  'spread', 8 + 8 * sqrt(d.n * (d.q / greatest(d.size, 1)) * (1 - d.q / greatest(d.size, 1)) * (1 - d.n / greatest(d.size, 1))))), m ->
transform(array(sequence(
  greatest(0L, d.n + d.q - d.size, cast(floor(m.mean - m.spread) as bigint)),
  least(d.q, d.n, cast(ceil(m.mean + m.spread) as bigint)))), xs ->
transform(array(aggregate(xs, named_struct('w', 1D, 'sum', 0D), (s, x) -> named_struct(
  'w', s.w * (d.q - x) * (d.n - x) / ((x + 1D) * greatest(d.size - d.q - d.n + x + 1, 1)), 'sum', s.sum + s.w)).sum), total ->
aggregate(xs, named_struct('w', 1D, 'sum', 0D, 'x', xs[0]), (s, x) -> named_struct(
  'w', s.w * (d.q - x) * (d.n - x) / ((x + 1D) * greatest(d.size - d.q - d.n + x + 1, 1)), 'sum', s.sum + s.w,
  'x', if(s.sum < d.u * total, x, s.x))).x)[0])[0])[0])[0]
"""

# One node of the tree: draw half of its items, source after source, from what is left.
HALF = f"""
aggregate(counts,
  named_struct('size', total, 'n', total div 2, 'left', cast(array() as array<bigint>)),
  (a, q) -> transform(array({DRAW.format(
    q="q", n="a.n", size="a.size",
    u="pmod(xxhash64({seed}, node, size(a.left)), 9007199254740992) / 9007199254740992D")}), x -> named_struct(
      'size', a.size - q, 'n', a.n - x, 'left', concat(a.left, array(x))))[0]).left
"""


def splitting_tree(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's exact quota to ``2 ** levels`` shards of equal size.

    ``quotas`` has ``source`` and ``quota``, one row per source.  Returns
    ``source`` and ``bounds``: how many of the source's documents the shards up to
    each one take.
    """
    nodes = (quotas.agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull(), "source", "quota"))).alias("s"))
             .select(F.lit(1).cast("long").alias("node"), F.col("s.source").alias("sources"), F.col("s.quota").alias("counts")))
    for _ in range(levels):
        nodes = (nodes.withColumn("total", F.expr("aggregate(counts, 0L, (a, q) -> a + q)"))
                 .withColumn("half", F.expr(HALF.replace("{seed}", str(seed))))
                 .withColumn("child", F.explode(F.array(
                     F.struct((F.col("node") * 2).alias("node"), F.col("half").alias("counts")),
                     F.struct((F.col("node") * 2 + 1).alias("node"),
                              F.zip_with("counts", "half", lambda a, b: a - b).alias("counts")))))
                 .select("child.node", "sources", "child.counts"))
    return (nodes.select("node", F.explode(F.arrays_zip("sources", "counts")).alias("s"))
            .select("node", "s.sources", "s.counts")
            .withColumn("upto", F.sum("counts").over(W.partitionBy("sources").orderBy("node")))
            .groupBy(F.col("sources").alias("source")).agg(F.sort_array(F.collect_list("upto")).alias("bounds")))


def in_random_order(docs: DataFrame) -> DataFrame:
    """Add to every row how many rows and words of its source come before it in the order of ``order``.

    ``tied`` tells that a row before it has the same ``order``.  A source is dealt to
    bins by ranges of ``order``, so that a large source is sorted by many tasks; sums over the
    bins join the parts.
    """
    binned = docs.withColumn("bin", F.shiftright("order", 64 - BIN_BITS))
    before = W.partitionBy("source").orderBy("bin").rowsBetween(W.unboundedPreceding, -1)
    bins = (binned.groupBy("source", "bin").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
            .select(F.col("source").alias("bin_source"), F.col("bin").alias("bin_no"),
                    F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                    F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before")))
    within = W.partitionBy("source", "bin").orderBy("order", "size")
    earlier = within.rowsBetween(W.unboundedPreceding, -1)
    return (binned.withColumn("n", F.count("*").over(earlier))
            .withColumn("words", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .withColumn("tied", F.coalesce(F.lag("order").over(within) == F.col("order"), F.lit(False)))
            .join(bins, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_no")))
            .withColumn("n", F.col("n") + F.col("n_before")).withColumn("words", F.col("words") + F.col("words_before"))
            .drop("bin", "bin_source", "bin_no", "n_before", "words_before"))


def mixing_plan(docs: DataFrame, weights: tuple[int, ...], most: int, shard_levels: int, seed: int) -> DataFrame:
    """One row for each source (``name``): what the mix takes of it, and where each shard begins.

    ``docs`` has ``source``, ``order`` and ``size``.  The mix takes a source's documents ``passes``
    times, and in one more pass those with an order before ``last``; documents at ``last``
    give ``last_words`` words each.  ``starts`` holds the pass and order at which the shards after the first begin.
    """
    docs = stored(docs, "document-sizes")
    full = docs.where("size > 0")
    sources = source_targets(docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("n_docs")), weights, most)
    target = F.round("target").cast("long")
    sources = stored(sources.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size")))
                                        .otherwise(0).cast("long"))
                     .withColumn("rest", target - F.col("passes") * F.col("source_size"))
                     .withColumnRenamed("source", "name"), "source-targets")
    ordered = stored(in_random_order(full), "random-order")

    def of_source(name: str) -> Column:
        return F.col("source").eqNullSafe(F.col(name))

    last = (ordered.join(sources.select("name", "rest"), of_source("name")).where("words < rest")
            .groupBy("name", "rest").agg(F.max("order").alias("last")))
    last = (ordered.join(last, of_source("name") & (F.col("order") == F.col("last"))).groupBy("name", "last", "rest")
            .agg(F.count("*").alias("alike"), F.min("n").alias("n_before"), F.min("words").alias("words_before"))
            .withColumn("last_words", F.expr("(rest - words_before) div alike"))
            .select(F.col("name").alias("last_name"), "last", "last_words",
                    (F.col("n_before") + F.when(F.col("last_words") > 0, F.col("alike")).otherwise(0)).alias("n_rest")))
    plan = stored(sources.join(last, F.col("name").eqNullSafe(F.col("last_name")), "left").drop("last_name", "rest"), "mixing-amounts")

    tree = splitting_tree(plan.where("source_size > 0").select(
        F.col("name").alias("source"), (F.col("passes") * F.col("n_docs") + F.coalesce("n_rest", F.lit(0))).alias("quota")), shard_levels, seed)
    starts = (plan.select("name", "n_docs").join(tree, of_source("name")).select("name", "n_docs", F.explode(F.slice("bounds", 1, (1 << shard_levels) - 1)).alias("at"))
              .selectExpr("name", "at div n_docs AS pass", "at % n_docs AS start"))
    starts = (ordered.join(starts, of_source("name") & (F.col("n") == F.col("start")))
              .groupBy("name").agg(F.collect_list(F.struct("pass", "order", "tied")).alias("starts")).withColumnRenamed("name", "start_name"))
    return stored(plan.join(starts, F.col("name").eqNullSafe(F.col("start_name")), "left").drop("start_name"), "mixing-plan")


# Shard of a document's copy in pass k: the shards that begin before it.  Rows that can't be told
# apart may lie on both sides of a beginning, and are dealt evenly to the shards that share them.
SHARD = """
size(filter(starts, s -> s.pass < k or (s.pass = k and (s.order < order or (s.order = order and not s.tied)))))
+ pmod(row, 1 + size(filter(starts, s -> s.pass = k and s.order = order and s.tied)))
"""


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, most: int = 3, shard_levels: int = 6, seed: int = 7) -> DataFrame:
    """Mix ``docs`` so that the sources' words meet their targets.

    Returns one row per input row: ``document``, ``size``, ``source_size``,
    ``target``, ``taken`` (words the mix takes, repeats counted) and ``copies``:
    for each copy its ``shard``, its ``place`` in the shard's random order and its
    ``words`` (all, but for the one document of a source that is cut).  A null
    source is a source of its own.  Documents without words are never needed and
    have no copy.  Rows with the same id and size are alike: if the mix needs only a
    part of them, each gives the same number of words.  The same input and seed
    give the same mix.

    The documents themselves are read once more and not shuffled: what the mix takes of
    them follows from the plan of their source.
    """
    order = F.xxhash64(F.lit(seed), "id")
    rows = packed(docs, F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    plan = mixing_plan(rows.select("source", order.alias("order"), "size"), weights, most, shard_levels, seed)
    part = (F.when((F.col("size") == 0) | F.col("last").isNull() | (F.col("order") > F.col("last")), 0)
            .when(F.col("order") < F.col("last"), F.col("size")).otherwise(F.least("size", "last_words")))
    copies = F.expr(f"""
        transform(filter(sequence(0L, passes), k -> size > 0 and (k < passes or part > 0)), k -> named_struct(
          'shard', cast({SHARD} as int), 'place', xxhash64(k, order, size), 'words', if(k < passes, size, part)))""")
    return (rows.withColumn("order", order).withColumn("row", F.xxhash64(F.monotonically_increasing_id()))
            .join(plan.withColumn("starts", F.coalesce("starts", F.expr("array()"))), F.col("source").eqNullSafe(F.col("name")))
            .withColumn("part", part).withColumn("copies", copies)
            .select("document", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("part")).alias("taken"), "copies"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its word number ``words``."""
    space, other = "[\\x20\\x09-\\x0D]", "[^\\x20\\x09-\\x0D]"
    return F.regexp_substr(text, F.concat(F.lit(f"^(?:{space}*+{other}++){{"), words.cast("string"), F.lit("}+")))


def mixing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document, and the shards its copies go to."""
    docs = source_table(spark, source_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "word-counts")
    dealt = F.aggregate("copies", F.lit(0).cast("long"), lambda words, copy: words + copy["words"])
    return mix_sources(sizes, F.col("size")).select(
        "document.doc_id", "size", "source_size", "target", dealt.alias("taken"), F.col("copies.shard").alias("shards"))
