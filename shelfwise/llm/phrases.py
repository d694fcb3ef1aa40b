"""Find phrases whose words occur together more often than chance.

Words are dealt to shards, rare ones first, and a phrase belongs to the first shard that
one of its words has.  Each shard gets the text around its own words, so all places of a
phrase meet in one shard, and only phrases that are frequent leave it.  Common words
come last: their shards get only text made of words as common.

A shard turns its text into word numbers and builds an FM-index over them.  Starting from
single words, intervals of the Burrows-Wheeler transform are extended to the left, so
that each step gives all longer phrases with their counts at once; the intervals inside a
phrase's interval are its extensions to the right.

A frequent phrase holds only frequent words and pairs of words.  Two passes over the
texts count these first, and shards get only text made of them.  They are looked up in
bit maps of a fixed size: a wrongly set bit costs time, never a phrase.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.llm.words import numbered_words
from shelfwise.session import source_table

BLOCK = 1 << 21     # words that are counted at once
READ = 1 << 18      # words that are searched at once for frequent pairs to deal
DEALT = 1 << 20     # words that are dealt to shards at once, from as many reads as it takes
SHARD = 1 << 19     # frequent words in the texts for each shard
SHARDS = 1 << 12    # most shards of a language
INDEXED = 1 << 22   # words that are indexed at once; larger shards are counted in parts
SLOTS = 1 << 20     # words are dealt to shards by the slot that their hash gives
MAP_BITS = 26       # a bit map has 2 ** MAP_BITS bits (8 MiB)
MIX = np.uint64(0x9E3779B97F4A7C15)


class FmIndex:
    """FM-index over word numbers; 0 ends a piece and must come last."""

    def __init__(self, text: np.ndarray):
        # Rank the suffixes by twice as many words in each round.  No two ends are equal, so
        # comparisons stop at the end of a piece.
        ends = np.flatnonzero(text == 0)
        rank = text.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        reach, distinct = 1, 0
        while distinct < len(text):
            key = rank * (rank.max() + 1)
            key[:-reach] += rank[reach:]
            order = np.argsort(key, kind="stable")
            new = np.append(0, np.cumsum(np.diff(key[order]) != 0))
            rank[order] = new
            reach, distinct = min(2 * reach, len(text) - 1), new[-1] + 1
        self.text, self.suffixes = text, order
        self.first = text[order]                # first word of each row
        self.last = text[order - 1]             # the word before it: the transform
        self.to_left = rank[order - 1]          # the row that starts with that word

    def phrases(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length from 2: places in the text of the distinct phrases, and their counts."""
        interval = np.where(self.first > 0, self.first, -1)
        for length in range(2, longest + 1):
            # Rows of one interval that have the same word before them are neighbours in the next one.
            rows = np.flatnonzero((interval >= 0) & (self.last > 0))
            wider = np.full(len(self.text), -1, dtype=np.int64)
            wider[self.to_left[rows]] = interval[rows]
            new = np.append(True, (wider[1:] != wider[:-1]) | (self.first[1:] != self.first[:-1]))
            interval = np.where(wider >= 0, np.cumsum(new), -1)
            start = np.flatnonzero(new & (wider >= 0))
            ends = np.append(np.flatnonzero(new), len(self.text))
            yield length, self.suffixes[start], ends[np.searchsorted(ends, start, side="right")] - start


def bit_map(hashes: DataFrame) -> np.ndarray:
    """Bit map of the low bits of the column ``h``; the driver gets its 64-bit parts, 2 ** (MAP_BITS - 6) at most."""
    parts = (hashes.select(F.expr(f"h & {(1 << MAP_BITS) - 1}").alias("bit"))
             .groupBy(F.expr("cast(bit div 64 as int)").alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return bits.view(np.uint64)


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64((1 << MAP_BITS) - 1)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0


def word_hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """Hash of each word in its language, as ``xxhash64(lang, word)`` gives it; 0 for the end of a piece."""
    seed = xxhash.xxh64_intdigest(lang, 42)
    return np.array([0, *(xxhash.xxh64_intdigest(w, seed) for w in words)], dtype=np.uint64)


def frequent_pairs(ids: np.ndarray, words: np.ndarray, word_map: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where two frequent words follow each other, and the hashes of these pairs."""
    known = marked(word_map, words)
    known[0] = False
    place = np.flatnonzero(known[ids[:-1]] & known[ids[1:]])
    pair = (words[ids[place]] * MIX) ^ (words[ids[place + 1]] >> np.uint64(1))
    pair = (pair ^ (pair >> np.uint64(32))) * MIX
    return place, pair ^ (pair >> np.uint64(29))


def only_pairs(ids: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The parts of the text that consist of the pairs at ``place``, each part followed by 0."""
    last = np.flatnonzero(np.diff(place, append=len(ids) + 1) != 1)   # a part's last pair
    after = np.repeat(last + 1, 2)
    return np.insert(ids[place], after, np.column_stack([ids[place[last] + 1], np.zeros(len(last), ids.dtype)]).ravel())


def shards_of_slots(words: DataFrame) -> np.ndarray:
    """Shard of each slot of words, rare ones first, so that shards have about equally many places.

    ``words`` has the hash ``h`` and the count ``n``; the driver gets one row a slot.
    """
    slots = words.groupBy(F.expr(f"cast(h & {SLOTS - 1} as int)").alias("slot")).agg(F.sum("n").alias("n")).toArrow()
    slot, n = slots["slot"].to_numpy(), slots["n"].to_numpy()
    order = np.argsort(n, kind="stable")
    places = np.cumsum(n[order])
    shards = np.zeros(SLOTS, np.int16)
    if len(n):
        shards[slot[order]] = (places - n[order]) * min(SHARDS, 1 + places[-1] // SHARD) // places[-1]
    return shards


def shard_texts(text: np.ndarray, shards: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each shard the parts of the text that hold its phrases, each part followed by 0.

    ``shards`` has the shard of each word, and -1 for 0, which must come last.  A phrase of up to
    ``longest`` words is found once in the text of the first shard that its words have.
    """
    found = []
    for step in (-1, 1):
        near = np.flatnonzero(shards >= 0)
        for distance in range(1, longest):
            near = near[shards[near + step * distance] >= shards[near]]
            if distance == 1:
                found.append(shards[near] * len(text) + near)
            found.append(shards[near] * len(text) + near + step * distance)
    places = np.unique(np.concatenate(found))     # in order of shard and place
    if not len(places):
        return
    shard, place = np.divmod(places, len(text))
    starts = np.flatnonzero(np.diff(shard, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(shard)], strict=True):
        own = place[start:end]
        after = np.flatnonzero(np.diff(own, append=len(text) + 1) != 1) + 1
        yield int(shard[start]), np.insert(text[own], after, 0)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Counts of all words (``lang``, ``phrase``, ``size``, ``n``), and of the longer phrases found ``least`` times.

    ``docs`` has ``lang`` and ``text`` as bytes.
    """
    spark = docs.sparkSession

    def count_words(batches):
        for lang, words, ids in numbered_words(batches, BLOCK):
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(words), pa.string()), "phrase": pa.array(words, pa.binary()),
                                              "n": pa.array(np.bincount(ids, minlength=len(words) + 1)[1:], pa.int64())})

    words = stored(docs.mapInArrow(count_words, "lang string, phrase binary, n bigint").groupBy("lang", "phrase")
                   .agg(F.sum("n").alias("n")).withColumn("size", F.lit(1)), "words")
    word_map = spark.sparkContext.broadcast(bit_map(words.where(F.col("n") >= least).select(F.xxhash64("lang", "phrase").alias("h"))))

    def count_pairs(batches):
        for lang, words, ids in numbered_words(batches, BLOCK):
            pairs, n = np.unique(frequent_pairs(ids, word_hashes(lang, words), word_map.value)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"h": pa.array(pairs.view(np.int64)), "n": pa.array(n, pa.int64())})

    pairs = docs.mapInArrow(count_pairs, "h bigint, n bigint").groupBy("h").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    pair_map = spark.sparkContext.broadcast(bit_map(pairs))

    slot_shards = spark.sparkContext.broadcast(shards_of_slots(words.where(F.col("n") >= least).select(F.xxhash64("lang", "phrase").alias("h"), "n")))

    def word_shards(lang, words):
        shards = slot_shards.value[(word_hashes(lang, words) & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.int64)
        shards[0] = -1
        return shards

    def deal_text(batches):
        def deal(lang, words, parts):
            text = np.concatenate(parts)
            rows = []
            for shard, own in shard_texts(text, word_shards(lang, words)[text], longest):
                used, numbers = np.unique(own, return_inverse=True)
                rows.append((shard, b" ".join([words[i - 1] for i in used[1:]]), numbers.astype(np.int32).tobytes()))
            shards, names, texts = zip(*rows, strict=True) if rows else ((), (), ())
            return pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(rows), pa.string()), "shard": pa.array(shards, pa.int32()),
                                               "words": pa.array(names, pa.binary()), "text": pa.array(texts, pa.binary())})

        # Each read has word numbers of its own; the words that are left get common ones.
        left: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
        for lang, words, ids in numbered_words(batches, READ):
            place, pair = frequent_pairs(ids, word_hashes(lang, words), word_map.value)
            text = only_pairs(ids, place[marked(pair_map.value, pair)])
            common, parts = left.setdefault(lang, ({}, []))
            used = np.unique(text)
            numbers = np.zeros(len(words) + 1, np.int64)
            numbers[used] = [common.setdefault(words[i - 1], len(common) + 1) if i else 0 for i in used]
            parts.append(numbers[text])
            if sum(map(len, parts)) >= DEALT:
                del left[lang]
                yield deal(lang, list(common), parts)
        for lang, (common, parts) in left.items():
            yield deal(lang, list(common), parts)

    def count_phrases(batches):
        def index(lang, shard, words, parts, at_least):
            text = np.concatenate(parts)
            names = pa.array(words, pa.binary())
            own = word_shards(lang, words) == shard
            for size, places, n in FmIndex(text).phrases(longest):
                # Phrases without a word of this shard are counted in another one.
                kept = (n >= at_least) & np.any([own[text[places + i]] for i in range(size)], axis=0)
                places, n = places[kept], n[kept]
                columns = [names.take(pa.array(text[places + i] - 1)) for i in range(size)]
                phrases = pc.binary_join_element_wise(*columns, b" ")
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(n), pa.string()), "phrase": phrases,
                                                  "size": pa.array(np.full(len(n), size), pa.int32()), "n": pa.array(n, pa.int64())})

        rows = ([value.as_py() for value in row] for batch in batches for row in zip(*batch.columns, strict=True))
        for (lang, shard), texts in groupby(rows, lambda row: row[:2]):
            common, parts, size, at_least = defaultdict(count(1).__next__), [], 0, least
            for _, _, words, text in texts:
                if size >= INDEXED:
                    # Parts of a large shard give all their phrases, as only the sums tell which are frequent.
                    at_least = 1
                    yield from index(lang, shard, list(common), parts, at_least)
                    common, parts, size = defaultdict(count(1).__next__), [], 0
                numbers = np.array([0, *map(common.__getitem__, words.split(b" "))])
                parts.append(numbers[np.frombuffer(text, np.int32)])
                size += len(parts[-1])
            yield from index(lang, shard, list(common), parts, at_least)

    phrases = (docs.mapInArrow(deal_text, "lang string, shard int, words binary, text binary")
               .repartition("lang", "shard").sortWithinPartitions("lang", "shard")
               .mapInArrow(count_phrases, "lang string, phrase binary, size int, n bigint").groupBy("lang", "phrase", "size")
               .agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return words, stored(phrases, "phrases")


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are parted by spaces and tabs, with A-Z lower-cased; no phrase goes past a line
    or one of ``.,;:!?``.  A phrase has two to ``longest`` words and occurs at least
    ``least`` times (``a``).  Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it
    scores ``1000 * a * n / (l * r)`` rounded down, its lowest-scoring cut counting, and
    the first of equal ones.  A phrase that is always part of the same longer one is left
    out.  A null language is ``und``; null texts hold nothing; repeated rows count as often
    as they occur; an empty table gives no rows.
    """
    words, phrases = frequent_phrases(
        docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")),
        longest, least)
    total = words.groupBy("lang").agg(F.sum("n").alias("total"))
    known = words.where(F.col("n") >= least).unionByName(phrases).select("lang", F.col("phrase").cast("string").alias("phrase"), "size", "n")
    phrases = known.where("size > 1")

    extended = (phrases.where("size > 2")
                .select("lang", F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))")).alias("phrase"), "n")
                .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    closed = phrases.join(extended, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").drop("longer")

    def part(name: str, n: str) -> DataFrame:
        return known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))

    score = "(cast(1000 * a as decimal(38, 0)) * n) div (cast(l as decimal(19, 0)) * r)"
    scored = (closed.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut"), "size")
              .selectExpr("*", "substring_index(phrase, ' ', cut) AS head", "substring_index(phrase, ' ', cut - size) AS tail")
              .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .join(total.withColumnRenamed("total", "n"), "lang").withColumn("score", F.expr(score))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    order = W.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score"))


def phrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return mine_phrases(source_table(spark, source_dir, "documents"))
