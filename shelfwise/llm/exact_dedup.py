"""Exact deduplication by deterministic block naming.

A text is cut into blocks of a fixed size.  Equal blocks get the same integer
name; then equal pairs of neighbouring names get one name, and so on, until each
text has a single name.  Names stand for contents, not for hashes of them, so
two texts have one identity exactly if they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.session import source_table

SPACES = (" ", "\n", "\t", "\r", "\x0b", "\x0c")


def without_spaces(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, F.coalesce(text, F.lit("")))


def block_code(block: Column, attempt: int) -> Column:
    """A 128-bit code by which a block's places find its name."""
    return F.struct(*(F.xxhash64(F.lit(2 * attempt + i), block).alias(f"h{i}") for i in range(2)))


def at_attempt(code, attempt: int):
    """``code`` with its attempt fixed, as a function of the block alone."""
    return lambda block: code(block, attempt)


def named(contents: DataFrame, *columns: str) -> DataFrame:
    """The distinct rows of ``columns``, sorted within their task and numbered."""
    return stored(contents.groupBy(*columns).agg(F.count("*").alias("copies")).sortWithinPartitions(*columns)
                  .select(*columns, F.monotonically_increasing_id().alias("name")), "names")


def block_names(docs: DataFrame, text: Column, block_chars: int, code=block_code) -> tuple[DataFrame, DataFrame]:
    """``docs`` with the codes of its blocks, and the name of each code.

    Block texts are shuffled once, copies being combined first; places know only
    the code.  Grouping by code and text shows whether two different blocks share
    a code, in which case the blocks are coded anew.
    """
    last = F.greatest(F.ceil(F.char_length("text") / block_chars), F.lit(1)).cast("int") - 1
    texts = docs.withColumn("text", text)
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring("text", i * block_chars + 1, F.lit(block_chars)))
    for attempt in range(8):
        coded = at_attempt(code, attempt)
        names = stored(texts.select(F.explode(blocks).alias("block")).select(coded(F.col("block")).alias("code"), "block")
                       .groupBy("code", "block").agg(F.count("*").alias("copies")).select("code")
                       .sortWithinPartitions("code").withColumn("name", F.monotonically_increasing_id()), "block-names")
        if names.groupBy("code").count().where("count > 1").isEmpty():
            return texts.withColumn("codes", F.transform(blocks, coded)), names
    raise RuntimeError("different blocks kept sharing a code")


def identities(docs: DataFrame, id_col: str, text_col: str, block_chars: int, code=block_code) -> DataFrame:
    """One row per document: ``row``, ``doc_id``, ``n_chars``, ``text_sha256``, ``n_blocks``, ``name``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("original"))
    coded, names = block_names(rows, without_spaces(F.col("original")), block_chars, code)
    rows = stored(coded.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.coalesce(F.char_length("original"), F.lit(0)).alias("n_chars"), F.size("codes").alias("n_blocks"), "codes"), "coded-documents")
    level = (rows.select("row", "n_blocks", F.posexplode("codes").alias("no", "code"))
             .join(names, "code").select("row", "n_blocks", "no", "name"))
    whole = [level.where("n_blocks = 1").select("row", "name")]
    left = rows.agg(F.max("n_blocks")).first()[0] or 0
    level = level.where("n_blocks > 1")
    while left > 1:
        pairs = stored(level.groupBy("row", (F.col("no") / 2).cast("int").alias("no")).agg(
            F.max(F.when(F.col("no") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("no") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second")), "pairs")
        level = pairs.join(named(pairs, "first", "second"), ["first", "second"]).select("row", "no", "name")
        left = (left + 1) // 2
    if len(level.columns) == 3:
        whole.append(level.select("row", "name"))
    return rows.drop("codes").join(reduce(DataFrame.union, whole), "row")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = 32_768, code=block_code) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256``.  Of equal texts the row with the most characters
    stays, then the one with the smallest id (a null id comes last), then, among
    repeated rows, the first read.  Null counts as the empty text.
    """
    rows = stored(identities(docs, id_col, text_col, block_chars, code), "identities")
    order = F.struct((-F.col("n_chars")).alias("size"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    groups = stored(rows.groupBy("n_blocks", "name").agg(F.min(order).alias("best"), F.count("*").alias("group_size")),
                    "equal-texts")
    return rows.join(groups, ["n_blocks", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def exact_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document: the equal document that stays, and how many are equal."""
    return exact_duplicates(source_table(spark, source_dir, "documents").select("doc_id", "text"))
