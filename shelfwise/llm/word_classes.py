"""Score texts with a class-based n-gram model.

Words are assigned to classes by exchange: each word moves to the class where the
class bigrams explain the training text best.  A text's probability is the product of
word probabilities, each weighed by how likely the word's class follows the one before it.

Only the most frequent words, a fixed number, choose their class; all other words, unseen
ones included, form one class.  Every word keeps the probability that its own count gives,
however many words there are: a fixed number of counts is broadcast, others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.llm.words import WHITE_SPACE, word_slices
from shelfwise.session import source_table

LONGEST = 64          # bytes of a word that can have a class of its own
CLASSES = 64
SWEEPS, SHARES = 4, 3  # every sweep moves each share of the words once
ENTRIES = 400_000     # words that a task counts before it hands them on
PAIRS = 1 << 22       # word pairs that a task counts at once
TRUST = 0.9           # weight of the class bigrams against the words' probabilities alone
END = b""             # the token that ends each text
REST, STOP = 0, 1     # numbers of the other words and of the end, and of their classes


class Numbers(dict):
    """Numbers of the frequent words; any other word has the number ``REST``."""

    def __missing__(self, word: bytes) -> int:
        return REST


@dataclass
class ClassModel:
    """Word numbers, ``log_prob`` and class by number, and ``gain`` by class and following class."""

    numbers: Numbers
    log_prob: np.ndarray
    classes: np.ndarray
    gain: np.ndarray


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    for batch in batches:
        for text in batch["text"]:
            for words in word_slices(text.as_py(), WHITE_SPACE):
                counts.update(words)
            counts[END] += 1
            if len(counts) > ENTRIES:
                yield rows()
                counts.clear()
    yield rows()


def number_texts(texts: pa.Array, numbers: Numbers) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Slices of the texts with their word numbers; a slice without words ends a text."""
    for text in texts:
        for words in word_slices(text.as_py(), WHITE_SPACE):
            if words:
                yield words, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        yield [], np.array([STOP])


def word_contexts(texts: DataFrame, numbers: Numbers, size: int) -> DataFrame:
    """For each word number under ``size``, how often each other one follows it (side 0) and precedes it (side 1)."""
    shared = texts.sparkSession.sparkContext.broadcast(numbers)

    def count_pairs(batches):
        def rows(parts):
            sequence = np.concatenate(parts)
            sequence[sequence >= size] = REST
            pairs, n = np.unique(sequence[:-1] * size + sequence[1:], return_counts=True)
            return pa.RecordBatch.from_pydict({"a": pa.array(pairs // size, pa.int32()), "b": pa.array(pairs % size, pa.int32()),
                                               "n": pa.array(n, pa.int64())})

        parts, waiting = [np.array([STOP])], 0
        for batch in batches:
            for _, found in number_texts(batch["text"], shared.value):
                parts.append(found)
                waiting += len(found)
                if waiting >= PAIRS:
                    yield rows(parts)
                    parts, waiting = [found[-1:]], 0
        yield rows(parts)

    pairs = stored(texts.mapInArrow(count_pairs, "a int, b int, n bigint").groupBy("a", "b").agg(F.sum("n").alias("n")), "word-pairs")
    sides = F.inline(F.array(F.struct(F.col("a").alias("word"), F.lit(0).alias("side"), F.col("b").alias("other"), "n"),
                             F.struct(F.col("b").alias("word"), F.lit(1).alias("side"), F.col("a").alias("other"), "n")))
    return stored(pairs.select(sides).groupBy("word").agg(F.collect_list(F.struct("side", "other", "n")).alias("contexts")), "word-contexts")


def class_contexts(batch: pa.RecordBatch, classes: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, their contexts by side and class, and how often each word follows itself."""
    words, lists = batch["word"].to_numpy(), batch["contexts"]
    side, other, n = (lists.flatten().field(name).to_numpy() for name in ("side", "other", "n"))
    row = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
    place = (row * 2 + side) * n_classes + classes[other]
    itself = (side == 0) & (other == words[row])
    return (words, np.bincount(place, n, len(words) * 2 * n_classes).reshape(-1, 2, n_classes),
            np.bincount(row[itself], n[itself], len(words)))


def best_class(own: int, after: np.ndarray, before: np.ndarray, itself: float, table: np.ndarray) -> int:
    """The class in which a word makes the training text likeliest, the others staying where they are.

    ``table`` holds the class bigrams, ``after`` and ``before`` the word's own ones.
    """
    def f(n):
        return n * np.log(np.maximum(n, 1))

    table, after, before = table.copy(), after.copy(), before.copy()
    table[own] -= after
    table[:, own] -= before
    table[own, own] += itself
    after[own] -= itself
    before[own] -= itself
    follows, leads = table.sum(axis=0), table.sum(axis=1)
    diagonal = np.diag(table)
    score = ((f(table + after) - f(table)).sum(axis=1) + (f(table + before[:, None]) - f(table)).sum(axis=0)
             - f(diagonal + after) - f(diagonal + before) + f(diagonal) + f(diagonal + after + before + itself)
             - f(leads + after.sum() + itself) + f(leads) - f(follows + before.sum() + itself) + f(follows))
    score[[REST, STOP]] = -np.inf
    return int(score.argmax()) if score.max() > score[own] + 1e-6 else own


def exchange(contexts: DataFrame, n_words: int, n_classes: int = CLASSES) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all word numbers, and the table of class bigrams.

    The words of a share move at the same time, so a sweep takes several shares.
    """
    sc = contexts.sparkSession.sparkContext
    classes = np.append([REST, STOP], 2 + np.arange(n_words) % (n_classes - 2))

    def bigrams() -> np.ndarray:
        shared = sc.broadcast(classes)

        def add_up(batches):
            total = np.zeros((n_classes, n_classes))
            for batch in batches:
                words, found, _ = class_contexts(batch, shared.value, n_classes)
                np.add.at(total, shared.value[words], found[:, 0])
            a, b = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b), "n": pa.array(total[a, b])})

        rows = contexts.mapInArrow(add_up, "a bigint, b bigint, n double").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
        table = np.zeros((n_classes, n_classes))
        table[rows["a"].to_numpy(), rows["b"].to_numpy()] = rows["n"].to_numpy()
        return table

    table = bigrams()
    for turn in range(SWEEPS * SHARES):
        shared = sc.broadcast((classes, table))

        def move(batches, turn=turn, shared=shared):
            known, table = shared.value
            for batch in batches:
                words, found, itself = class_contexts(batch, known, n_classes)
                moved = [(w, best_class(known[w], found[i, 0], found[i, 1], itself[i], table))
                         for i, w in enumerate(words) if w > STOP and w % SHARES == turn % SHARES]
                yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in moved], pa.int32()),
                                                  "to": pa.array([c for _, c in moved], pa.int32())})

        rows = contexts.mapInArrow(move, "word int, to int").toArrow()
        classes = classes.copy()
        classes[rows["word"].to_numpy()] = rows["to"].to_numpy()
        table = bigrams()
    return classes, table


def train_class_model(texts: DataFrame, counts: DataFrame, tokens: int, distinct: int, dictionary: int, classed: int) -> ClassModel:
    """Number the ``dictionary`` most frequent words of ``texts`` and learn classes for the first ``classed`` of them."""
    frequent = (counts.where((F.col("word") != F.lit(END)) & (F.length("word") <= LONGEST))
                .orderBy(F.desc("n"), "word").limit(dictionary).toArrow())
    ends = counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).first()[0] or 0
    words = frequent["word"].to_pylist()
    numbers = Numbers(zip(words, range(2, len(words) + 2), strict=True))
    classed = min(classed, len(words))
    classes, table = exchange(word_contexts(texts, numbers, classed + 2), classed)
    classes = np.append(classes, np.full(len(words) - classed, REST))

    prob = (np.append([0, ends], frequent["n"].to_numpy()) + 0.5) / (tokens + 0.5 * (distinct + 1))
    share = np.bincount(classes, prob, CLASSES)
    share[REST] = max(1 - share[STOP:].sum(), 0.0)
    share = np.maximum(share, 1e-300)
    # How much likelier a class is after another one than anywhere; unseen pairs of classes count as unrelated.
    likelier = (table / share + 1) / (table.sum(axis=1, keepdims=True) + 1)
    return ClassModel(numbers, np.log10(prob), classes, np.log10(1 - TRUST + TRUST * likelier))


def score_texts(docs: DataFrame, learn: Column, dictionary: int = 131_072, classed: int = 16_384, text_col: str = "text") -> DataFrame:
    """Log-probability of every text under a class-based model of the texts where ``learn`` is true.

    Words are parted by ASCII white space, A-Z lower-cased, and an end token follows.
    Returns ``document`` (all columns but the text), ``n_tokens``, ``n_known`` (tokens found
    in the training texts), ``train_tokens``, ``base_score`` (words alone, each count
    raised by a half) and ``score``, both as base-10 logarithms.  A null text is empty and
    has its end only; equal texts have equal scores; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.where(learn).select(F.col(text_col).cast("binary").alias("text"))
    counts = stored(texts.mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = spark.sparkContext.broadcast(train_class_model(texts, counts, tokens, distinct, dictionary, classed))

    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        known = np.append([False, tokens > 0], np.ones(len(model.numbers), bool))
        rows, row, rest, before = [], np.zeros(4), Counter(), STOP
        for words, numbers in number_texts(texts, model.numbers):
            classes = model.classes[numbers]
            others = numbers == REST
            row += (len(numbers), known[numbers].sum(), model.log_prob[numbers[~others]].sum(),
                    model.gain[np.append(before, classes[:-1]), classes].sum())
            rest.update(compress(words, others.tolist()))
            before = classes[-1]
            if not words:
                rows.append((*row, list(rest.items())))
                row, rest = np.zeros(4), Counter()
        columns = list(zip(*rows, strict=True)) or [()] * 5
        items = [{"word": w, "times": n} for found in columns[4] for w, n in found]
        offsets = np.cumsum([0, *map(len, columns[4])])
        keys = [xxhash.xxh3_128_digest(text.as_py() or b"") for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), *(pa.array(np.array(c, np.int64)) for c in columns[:2]), *(pa.array(c, pa.float64()) for c in columns[2:4]),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items, pa.struct([("word", pa.binary()), ("times", pa.int64())])))],
            ["key", "n_tokens", "n_known", "base", "gain", "rest"])

    kinds = "key binary, n_tokens bigint, n_known bigint, base double, gain double, rest array<struct<word: binary, times: bigint>>"
    found = stored(docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("document"),
                               F.arrow_udf(score, kinds)(F.col(text_col).cast("binary")).alias("found")).select("document", "found.*"), "scored-texts")
    # Words without a number: their counts are looked up, once for equal texts.
    log_prob = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    others = (found.where(F.size("rest") > 0).select("key", "rest").dropDuplicates(["key"]).select("key", F.inline("rest"))
              .join(counts, "word", "left").groupBy("key")
              .agg(F.sum(F.col("times") * log_prob).alias("other_base"), F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("other_known")))
    base = F.col("base") + F.coalesce("other_base", F.lit(0.0))
    return found.join(others, "key", "left").select(
        "document", "n_tokens", (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain")).alias("score"))


def held_out(id_col: str) -> Column:
    """True for the fifth of the documents that the model doesn't learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 1


def text_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; a fifth of them is held out from training."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    return score_texts(docs, ~held_out("doc_id")).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
