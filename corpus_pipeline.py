"""Turn raw documents into a tokenised training mix.

The stages run in order, each on the documents that the one before it kept:
reject texts in no language, drop lines that many documents share, keep one
document of each near-duplicate group, mix the sources by weight, and encode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.bpe import default_vocabulary, tokenize
from shelfwise.llm.language_id import UNDETERMINED, identify_languages
from shelfwise.llm.line_dedup import dedup_lines
from shelfwise.llm.mixing import first_words, mix_sources, word_count
from shelfwise.llm.simhash import near_duplicates
from shelfwise.llm.tables import packed, stored
from shelfwise.session import source_table

SHARD_LEVELS = 6  # the mix has 2 ** SHARD_LEVELS shards


def with_text(columns: list[str], text: str) -> list:
    """The columns of the packed document, the text replaced by the column ``text``."""
    return [F.col(text).alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose text is in a language; the others hold no letters at all.

    The predicted language fills in where a document has none; it stays null if
    there are no languages to learn from.
    """
    found = identify_languages(docs).where(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
    return found.select(*(F.coalesce(F.col("document").getField(c), "lang_pred").alias(c) if c == "lang"
                          else F.col("document").getField(c).alias(c) for c in docs.columns))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the long lines that five documents or more share.

    A document of which nothing is left but white space goes.
    """
    return dedup_lines(docs).where(F.col("text").rlike("[^\\x20\\x09-\\x0D]")).select(*with_text(docs.columns, "text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, null coming last.

    Ids may be missing or repeated, so rows are told apart by a number of their own.
    """
    rows = stored(packed(docs, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicates(rows.select("row", "document.text"), "row").select(F.col("doc_id").alias("row"), "component_id")
    doc_id = F.col("document.doc_id")
    kept = (rows.select("row", F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), "row").alias("place"))
            .join(groups, "row").groupBy("component_id").agg(F.min("place").alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("document.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; the last of a source may be cut.

    Each partition is a shard of the mix, in the shard's random order.
    """
    taken = (mix_sources(docs, word_count(F.col("text")), shard_levels=SHARD_LEVELS)
             .select("document", "size", F.explode("copies").alias("copy"))
             .withColumn("part", F.when(F.col("copy.words") == F.col("size"), F.col("document.text"))
                         .otherwise(first_words(F.col("document.text"), F.col("copy.words")))))
    return (taken.select(F.struct(*with_text(docs.columns, "part")).alias("document"), "copy.shard", "copy.place")
            .repartitionById(1 << SHARD_LEVELS, "shard").sortWithinPartitions("place").select("document.*"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids (packed as little-endian 32-bit integers) of every document of the mix.

    Decoding must give back the text; a row where it does not ends the job.
    """
    tokens = tokenize(docs, default_vocabulary())
    same = F.col("decoded") == F.coalesce("document.text", F.lit(""))
    return tokens.select("document.doc_id", "document.lang", "document.source", "n_tokens",
                         F.when(same, F.col("ids")).otherwise(F.raise_error(F.lit("decoded text differs"))).alias("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_by_source),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each result being written and read again."""
    docs = source_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
