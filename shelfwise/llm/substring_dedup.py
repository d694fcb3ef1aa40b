"""Substring deduplication with an FM-index per shard.

A window is a run of words.  Windows that occur twice share an anchor: the
smallest hashed word group in them.  Anchors found once in the corpus are passed
over; text around the others is dealt to shards by anchor, so that all copies of
a window meet in one shard.  There an FM-index over the shard's passages is
searched backwards for every window, and the first occurrence stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.simhash import word_pieces
from shelfwise.llm.tables import packed, stored
from shelfwise.session import source_table

ANCHOR = 6              # words of an anchor
PLACE_BITS = 20         # a piece of text has fewer words than 2 ** 20
SHARD_WORDS = 400_000   # words indexed at once, unless one anchor has more
FREQUENT = 4_000        # anchors with more places are dealt to shards window by window
M1, M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with a common anchor: first window, number of windows, anchor hash."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    h = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    n = len(h) - ANCHOR + 1
    group = np.zeros(n, dtype=np.uint64)
    for i in range(ANCHOR):
        group = group * M1 + h[i:i + n]
    group ^= group >> np.uint64(31)
    group *= M2
    # The smallest group of each window, the leftmost of equal ones: the place fills the low bits.
    low = np.uint64((1 << PLACE_BITS) - 1)
    best, reach, span = (group & ~low) | np.arange(n, dtype=np.uint64), 1, window - ANCHOR + 1
    while reach < span:
        step = min(reach, span - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    place = (best & low).astype(np.int64)
    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return start, np.diff(np.append(start, len(place))), group[place[start]]


def text_anchors(text: bytes | None, window: int) -> Iterator[tuple[list[bytes], int, np.ndarray, np.ndarray, np.ndarray]]:
    """Words of each piece of a text, the piece's first word number, and its runs of windows."""
    words, first = [], 0
    for more in word_pieces(text or b""):
        words += more
        yield words, first, *anchors(words, window)
        done = max(len(words) - window + 1, 0)
        words, first = words[done:], first + done


class WaveletTree:
    """Rank queries on a sequence of integers, kept as one bit vector per binary digit."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = []
        for shift in range(max(int(alphabet - 1).bit_length(), 1) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            words = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little").view("<u8")
            ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((shift, words, np.append(0, ones[:-1]), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        self.base = np.zeros(alphabet, dtype=np.int64)
        self.base = self.rank(np.arange(alphabet), np.zeros(alphabet, dtype=np.int64))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position ``end``."""
        at = end
        for shift, words, before, zeros in self.levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at - self.base[symbol]


class FMIndex:
    """Backward search over a text of integers, for patterns of up to ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        order, reach = text, 1
        while reach < depth:
            step = min(reach, depth - reach)
            key = order * (order.max() + 1) + np.append(order[step:], np.zeros(min(step, len(order)), order.dtype))[:len(order)]
            order = np.unique(key, return_inverse=True)[1]
            reach += step
        self.suffixes = np.argsort(order, kind="stable")
        ranks = order[self.suffixes]
        self.context = np.cumsum(np.append(0, ranks[1:] != ranks[:-1]))  # rows with equal first symbols
        alphabet = int(text.max()) + 1
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=alphabet)))
        self.tree = WaveletTree(text[self.suffixes - 1], alphabet)

    def matching(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Matching statistics of the windows of ``text`` at ``starts``.

        For each window: how many of its last words occur at two places or more,
        and, where all ``length`` words do, the first of their rows in the index.
        """
        matched, row = np.zeros(len(starts), dtype=np.int64), np.full(len(starts), -1)
        open_, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), len(self.suffixes))
        for step in range(1, length + 1):
            symbol = text[starts[open_] + length - step]
            both = self.tree.rank(np.append(symbol, symbol), np.append(low, high))
            low, high = self.before[symbol] + both[:len(symbol)], self.before[symbol] + both[len(symbol):]
            several = high - low > 1
            open_, low, high = open_[several], low[several], high[several]
            matched[open_] = step
        row[open_] = low
        return matched, row


def first_windows(passages: list[bytes], docs: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Windows of the passages that occur nowhere earlier, as (passage, window in it) rows.

    A passage begins at word ``starts`` of document ``docs``; earlier means a
    smaller document id, or an earlier word of the same document.
    """
    words = [p.split(b" ") for p in passages]
    sizes = np.array([len(w) for w in words])
    hashed = np.array([xxhash.xxh3_64_intdigest(w) for found in words for w in found], dtype=np.uint64)
    symbols = np.unique(hashed, return_inverse=True)[1] + 1
    begin = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(int(sizes.sum()) + len(sizes), dtype=np.int64)  # a zero ends each passage
    inside = np.ones(len(text), dtype=bool)
    inside[begin + sizes] = False
    text[inside] = symbols
    passage = np.repeat(np.arange(len(sizes)), sizes - window + 1)
    offset = np.arange(len(passage)) - np.repeat(np.cumsum(sizes - window + 1) - (sizes - window + 1), sizes - window + 1)
    index = FMIndex(text, window)
    place = begin[passage] + offset
    row = index.matching(text, place, window)[1]
    # Number the windows in reading order, and find the first of each context.
    order = np.lexsort((starts[passage] + offset, docs[passage]))
    address = np.stack([docs[passage], starts[passage] + offset])[:, order]
    number = np.empty(len(order), dtype=np.int64)
    number[order] = np.cumsum(np.append(0, (address[:, 1:] != address[:, :-1]).any(axis=0)))
    at = np.full(len(text), len(text))
    at[place] = number
    earliest = np.full(index.context[-1] + 1, len(text))
    np.minimum.at(earliest, index.context, at[index.suffixes])
    first = (row < 0) | (earliest[index.context[row]] == number)
    return np.stack([passage[first], offset[first]])


Passages = dict[tuple[int, bytes], tuple[int, int]]  # (anchor, words) -> (document, first word)


def keep_first(firsts: Passages, passage: tuple[int, bytes], place: tuple[int, int]) -> None:
    """Of equal passages only the first counts: all windows of the others are repeats."""
    firsts[passage] = min(firsts.get(passage, place), place)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Per document: ``runs`` of windows that may repeat, and the ``firsts`` among them."""
    def count(batches):
        for batch in batches:
            found = [a for t in batch["text"] for *_, a in text_anchors(t.as_py(), window)]
            anchor, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "n": n})

    def locate(batches):
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                for _, first, start, size, anchor in text_anchors(text.as_py(), window):
                    yield pa.RecordBatch.from_pydict({
                        "anchor": anchor.view(np.int64), "doc_id": np.full(len(start), doc_id),
                        "start": (first + start).astype(np.int32), "size": size.astype(np.int32)})

    def passages(batches):
        for batch in batches:
            firsts: Passages = {}
            for doc_id, text, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"], strict=True):
                words = [w for piece in word_pieces(text.as_py()) for w in piece]
                start, size, anchor, n = (runs.values.field(i).to_pylist() for i in range(4))
                for s, c, a, copies in zip(start, size, anchor, n, strict=True):
                    parts = [(s, c)] if copies <= FREQUENT else [(s + i, 1) for i in range(c)]
                    for at, many in parts:
                        content = b" ".join(words[at:at + many + window - 1])
                        key = a if copies <= FREQUENT else xxhash.xxh3_64_intdigest(content) - (1 << 63)
                        keep_first(firsts, (key, content), (doc_id, at))
            yield pa.RecordBatch.from_pydict({
                "key": pa.array([k for k, _ in firsts], pa.int64()), "passage": pa.array([c for _, c in firsts], pa.binary()),
                "doc_id": pa.array([d for d, _ in firsts.values()], pa.int64()),
                "start": pa.array([s for _, s in firsts.values()], pa.int32())})

    def search(batches):
        def shard(table):
            firsts: Passages = {}
            for key, content, *place in zip(*(table[c].to_pylist() for c in ("key", "passage", "doc_id", "start")), strict=True):
                keep_first(firsts, (key, content), tuple(place))
            contexts = Counter(key for key, _ in firsts)
            docs, starts = np.array(list(firsts.values()), dtype=np.int64).T
            # A passage that is alone with its anchor has nothing to match: all its windows are first.
            shared = np.array([contexts[key] > 1 for key, _ in firsts])
            sizes = np.array([content.count(b" ") + 2 - window for _, content in firsts])[~shared]
            passage = np.repeat(np.flatnonzero(~shared), sizes)
            offset = np.arange(len(passage)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            if shared.any():
                contents = [content for (_, content), s in zip(firsts, shared, strict=True) if s]
                found, place = first_windows(contents, docs[shared], starts[shared], window)
                passage, offset = np.append(passage, np.flatnonzero(shared)[found]), np.append(offset, place)
            return pa.RecordBatch.from_pydict({"doc_id": docs[passage], "first": (starts[passage] + offset).astype(np.int32)})

        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            held = part if held is None else pa.concat_tables([held, part])
            while held.num_rows > SHARD_WORDS // window:
                key = held["key"].to_numpy()
                # The last key may go on in the next batch.
                ends = np.flatnonzero(key[1:] != key[:-1]) + 1
                if not len(ends):
                    break
                end = int(ends[min(np.searchsorted(ends, SHARD_WORDS // window), len(ends) - 1)])
                yield shard(held.slice(0, end))
                held = held.slice(end).combine_chunks()
        if held is not None and held.num_rows:
            yield shard(held)

    repeated = stored(docs.select("text").mapInArrow(count, "anchor bigint, n bigint")
                      .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "repeated-anchors")
    runs = stored(docs.mapInArrow(locate, "anchor bigint, doc_id bigint, start int, size int").join(repeated, "anchor")
                  .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "anchor", "n")).alias("runs")), "repeated-runs")
    firsts = (docs.join(runs, "doc_id").mapInArrow(passages, "key bigint, passage binary, doc_id bigint, start int")
              .repartition("key").sortWithinPartitions("key").mapInArrow(search, "doc_id bigint, first int")
              .groupBy("doc_id").agg(F.collect_list("first").alias("firsts")))
    return stored(runs.select("doc_id", F.col("runs.start").alias("starts"), F.col("runs.size").alias("sizes"))
                  .join(firsts, "doc_id", "left"), "repeated-windows")


def dedup_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word in a run of ``window`` words that also starts earlier.

    Returns ``document``, ``text`` (the words left, joined by one space),
    ``n_words`` and ``n_removed``.  Words lie between ASCII white space.  Earlier
    means a smaller id, or an earlier word of the same document, in the input as
    it is.  A null text has no words.  Rows with one id count as one document, so
    they don't remove each other's words; rows without an id are left as they are.
    """
    def strip(texts: pd.Series, starts: pd.Series, sizes: pd.Series, firsts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, size, first in zip(texts, starts, sizes, firsts, strict=True):
            words = [w for piece in word_pieces(text or b"") for w in piece]
            if start is not None:
                again = np.zeros(len(words) + 1, dtype=np.int64)
                for s, n in zip(start, size, strict=True):
                    again[s:s + n] = 1
                again[first if first is not None else []] = 0
                change = np.zeros(len(words) + window + 1, dtype=np.int64)
                change[:len(again)] += again
                change[window:window + len(again)] -= again
                gone = np.cumsum(change)[:len(words)] > 0
                kept = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
            else:
                kept = words
            rows.append((b" ".join(kept).decode("utf-8", "replace"), len(words), len(words) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    rows = packed(docs, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = repeated_windows(rows.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL"), window)
    left = F.pandas_udf(strip, "text string, n_words long, n_removed long")("text", "starts", "sizes", "firsts")
    return rows.join(found, "doc_id", "left").select("document", left.alias("left")).select("document", "left.*")


def substring_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, words removed as repeats of 20 or more, and a digest of the rest."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    return dedup_substrings(docs).select("document.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
