"""Audit how the sources of each language differ in their words.

Every source, and every language as a whole, is a smoothed distribution over the
language's common terms.  Two distributions are compared term by term with a
chi-squared distance.  Comparing all pairs is a sparse matrix product after
Gustavson: terms are held with the sources that use them, and each source scatters its
terms through that index into a dense accumulator with one place for each peer, so no
pair of postings is ever a row.  Terms that a source lacks have a base probability of
their own; what the product leaves out for them is corrected afterwards.

All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.llm.words import NO_LETTERS, word_slices
from shelfwise.session import source_table

ENTRIES = 400_000      # terms that a task counts before it hands them on
POSTINGS = 1 << 20     # postings that are multiplied at once
COUNTS = "lang string, source string, term binary, n bigint, docs bigint"


def probability(n: str, total: str, terms: str) -> Column:
    """Smoothed probability of a term with ``n`` of ``total`` occurrences, in billionths, at least 1."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20, 0)) * 1000000000) div greatest(cast({total} as decimal(20, 0)) + 2 * {terms}, 1)")


def distance(p: str, q: str) -> str:
    return f"({p} - {q}) * ({p} - {q}) div ({p} + {q})"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and one row without term for each source."""
    n: dict[tuple, Counter] = {}
    docs: dict[tuple, Counter] = {}

    def rows():
        for (lang, source), counts in n.items():
            terms = list(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(terms) + 1), pa.string()), "source": pa.array([source] * (len(terms) + 1), pa.string()),
                "term": pa.array([*terms, None], pa.binary()), "n": pa.array([*counts.values(), 0], pa.int64()),
                "docs": pa.array([*map(docs[lang, source].__getitem__, terms), 0], pa.int64())})

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"], strict=True):
            group, found = (lang, source), set()
            for words in word_slices(text.as_py(), NO_LETTERS):
                n.setdefault(group, Counter()).update(words)
                found.update(words)
            n.setdefault(group, Counter())
            docs.setdefault(group, Counter()).update(found)
        if sum(map(len, n.values())) > ENTRIES:
            yield from rows()
            n.clear()
            docs.clear()
    yield from rows()


def scatter(sources: np.ndarray, p: np.ndarray, base: np.ndarray, size: np.ndarray, n_sources: int) -> Iterator[np.ndarray]:
    """For each source, what the terms it shares with each peer add to the distance.

    Postings stand term by term, ``size`` being the number of postings of each term.
    The part that the peers' base probabilities account for is taken off.
    """
    def f(a, b):
        return (a - b) * (a - b) // (a + b)

    start, term = np.cumsum(size) - size, np.repeat(np.arange(len(size)), size)
    by_source = np.argsort(sources, kind="stable")
    for own in np.split(by_source, np.cumsum(np.bincount(sources, minlength=n_sources))[:-1]):
        lengths = size[term[own]]
        other = np.repeat(start[term[own]] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        mine = np.repeat(own, lengths)
        sums = np.zeros(n_sources, np.int64)
        np.add.at(sums, sources[other], f(p[mine], p[other]) - f(p[mine], base[other]) - f(base[mine], p[other])
                  + f(base[mine], base[other]))
        yield sums


def shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply the term-major index with itself, block by block."""
    def multiply(lang: str, rows: list[pa.Array]) -> pa.RecordBatch:
        size = np.concatenate([r.value_lengths().to_numpy(zero_copy_only=False) for r in rows]).astype(np.int64)
        postings = pa.concat_arrays([r.flatten() for r in rows])
        sources = postings.field("source").dictionary_encode()
        names = sources.dictionary
        sums = np.array(list(scatter(sources.indices.to_numpy(), postings.field("p").to_numpy(), postings.field("base").to_numpy(),
                                     size, len(names)))).reshape(len(names), len(names))
        a, b = np.nonzero(sums)
        return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)),
                                           "item": names.take(pa.array(b)), "value": pa.array(sums[a, b], pa.int64())})

    waiting: dict[str, list[pa.Array]] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            rows = waiting.setdefault(lang, [])
            rows.append(batch["postings"].filter(pa.array(langs.indices.to_numpy() == i)))
            if sum(len(r.flatten()) for r in rows) >= POSTINGS:
                yield multiply(lang, waiting.pop(lang))
    for lang, rows in waiting.items():
        yield multiply(lang, rows)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms are runs of letters, found in at least ``least_docs`` documents of the
    language; A-Z are lower-cased.  Part ``pair`` has a row for each other source of
    the language, part ``term`` the ``top`` terms that the source uses more than the
    language does.  A null text, language or source counts as empty.  A source without
    terms takes part like any other; repeated rows count as often as they occur; an
    empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                        F.col(text_col).cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term")
                    .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "source-terms")
    used = counts.where("term IS NOT NULL")
    kept = used.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= least_docs)
    kept = stored(used.drop("docs").join(kept.drop("docs"), ["lang", "term"]), "kept-terms")

    # One row for each source: its occurrences and terms, and those of its language.
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("lang_terms"))
    sources = stored(
        counts.where("term IS NULL").select("lang", "source")
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("terms")), ["lang", "source"], "left")
        .join(langs, "lang", "left").na.fill(0)
        .withColumn("base", probability("0", "total", "lang_terms")), "sources")

    rated = stored(kept.join(sources.select("lang", "source", "total", "base", "lang_total", "lang_terms"), ["lang", "source"])
                   .select("lang", "source", "term", "base", probability("n", "total", "lang_terms").alias("p"),
                           probability("lang_n", "lang_total", "lang_terms").alias("q")), "term-probabilities")
    shared = (rated.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "base")).alias("postings"))
              .select("lang", "postings").mapInArrow(shared_terms, "lang string, source string, item string, value bigint"))

    # Terms of a source against the base probability of each peer; equal probabilities are taken together.
    used_p = (rated.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
              .groupBy("lang", "source").agg(F.collect_list(F.struct("p", "n")).alias("used")))
    peers = sources.groupBy("lang").agg(F.collect_list(F.struct(F.col("source").alias("item"), F.col("base").alias("q"),
                                                                F.col("terms").alias("item_terms"))).alias("peers"))
    own = F.expr(f"coalesce(aggregate(used, 0L, (sum, t) -> sum + t.n * ({distance('t.p', 'q')})), 0L)")
    neither = F.expr(f"(lang_terms - terms - item_terms) * ({distance('base', 'q')})")
    rest = (sources.join(used_p, ["lang", "source"], "left").join(peers, "lang").select("*", F.inline("peers"))
            .where("item <> source").withColumn("own", own)
            .select("lang", F.inline(F.array(F.struct("source", "item", (F.col("own") + neither).alias("value")),
                                             F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("own").alias("value"))))))
    pairs = (rest.unionByName(shared.where("item <> source")).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (rated.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                         F.expr(distance("p", "q")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(terms)


def divergence_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distances between the sources of each language, and each source's ten most typical terms."""
    return source_divergence(source_table(spark, source_dir, "documents"))
