"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Words are encoded in batches: the symbols of many words lie in one flat array,
and each round merges the lowest-ranked pair of every word at once.  Token ids
are packed as little-endian unsigned 32-bit integers in one binary value.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import packed
from shelfwise.session import source_table

# The split of a text into words that byte-level vocabularies of this kind are built on.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_GAP = re.compile(r" (?=\S)")
ODD_GAP = re.compile(r" (?:\s|\Z)")
UNRANKED = np.int64(1) << 40
PIECE = 1 << 19       # characters encoded at once
CACHED = 120_000      # chunks remembered by one task
CACHED_LENGTH = 48


@dataclass
class Vocabulary:
    """Token bytes by id, and merges as sorted pair keys with rank and result."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    specials: dict[str, int]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON form of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    alphabet = byte_alphabet()
    ids = spec["model"]["vocab"]
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *specials.values()]) + 1)
    for name, i in ids.items():
        tokens[i] = bytes(alphabet[c] for c in name)
    for name, i in specials.items():
        tokens[i] = name.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([(ids[a] << 32) | ids[b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    return Vocabulary(
        tokens, np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]),
        keys[order], order.astype(np.int64), np.array([ids[a + b] for a, b in merges])[order], specials)


def _ranked(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray, together: np.ndarray):
    """Rank and merged id of each pair; unranked where it has no merge or spans two words."""
    keys = (left << 32) | right
    at = np.searchsorted(vocabulary.pair_keys, keys)
    at[at == len(vocabulary.pair_keys)] = 0
    known = together & (vocabulary.pair_keys[at] == keys)
    return np.where(known, vocabulary.pair_ranks[at], UNRANKED), vocabulary.merged_ids[at]


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """Packed token ids of each non-empty word."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), sizes)
    last = np.append(word[1:] != word[:-1], True)
    ranks, merged = _ranked(vocabulary, symbols, np.append(symbols[1:], 0), ~last)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
        open_ = best != UNRANKED
        if not open_.all():
            done.append((word[~open_], symbols[~open_]))
            symbols, word, ranks, merged, best = (x[open_] for x in (symbols, word, ranks, merged, best))
            if not len(symbols):
                break
        # Of overlapping equal pairs (a a a), every second one merges, from the left.
        at = np.flatnonzero(ranks == best)
        run = np.append(True, np.diff(at) != 1)
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
        symbols[at] = merged[at]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        symbols, word, ranks, merged = (x[keep] for x in (symbols, word, ranks, merged))
        near = np.zeros(len(symbols) + 1, dtype=bool)  # the last place stands for "before the first"
        near[at] = near[at - 1] = True
        changed = np.flatnonzero(near[:-1])
        after = np.minimum(changed + 1, len(symbols) - 1)
        ranks[changed], merged[changed] = _ranked(
            vocabulary, symbols[changed], symbols[after], (word[changed] == word[after]) & (after > changed))
    owner = np.concatenate([np.empty(0, np.int64), *(w for w, _ in done)])
    order = np.argsort(owner, kind="stable")
    packed_ids = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes() if done else b""
    ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
    return [packed_ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)] if words else []


class Encoder:
    """Encodes texts, remembering the ids of short chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        names = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def _chunks(self, text: str) -> list[str]:
        # No word reaches across a space that a non-space follows, so such
        # chunks can be encoded, and remembered, one by one.
        if ODD_GAP.search(text) is None:
            first, *rest = text.split(" ")
            return [first, *(f" {x}" for x in rest)] if first else [f" {x}" for x in rest]
        cuts = [0, *(m.start() for m in WORD_GAP.finditer(text)), len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]

    def _learn(self, chunks: set[str]) -> None:
        split = [WORDS.findall(chunk) for chunk in chunks]
        words = list(set().union(*split))
        ids = dict(zip(words, merge_words(self.vocabulary, [w.encode() for w in words]), strict=True))
        for chunk, found in zip(chunks, split, strict=True):
            self.known[chunk] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def _plain(self, texts: list[str]) -> list[bytes]:
        chunks = [self._chunks(t) for t in texts]
        if len(self.known) > CACHED:
            self.known = {}
        new = set().union(*chunks).difference(self.known)
        self._learn(new)
        encoded = [b"".join(map(self.known.__getitem__, found)) for found in chunks]
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del self.known[chunk]
        return encoded

    def _parts(self, text: str):
        """Plain parts of at most about ``PIECE`` characters, and special tokens' ids."""
        for part in self.special.split(text) if self.special else [text]:
            if part in self.vocabulary.specials:
                yield self.vocabulary.specials[part]
                continue
            start = 0
            while start < len(part):
                cut = WORD_GAP.search(part, start + PIECE) if len(part) - start > PIECE else None
                end = cut.start() if cut else len(part)
                yield part[start:end]
                start = end

    def encode(self, texts) -> list[bytes]:
        """Packed ids of each text; null counts as empty."""
        results: list[list[bytes]] = []
        waiting: list[tuple[int, int, str]] = []
        size = 0

        def flush():
            for (i, k, _), ids in zip(waiting, self._plain([t for _, _, t in waiting]), strict=True):
                results[i][k] = ids
            waiting.clear()

        for i, text in enumerate(texts):
            results.append([])
            for part in self._parts(text or ""):
                if isinstance(part, int):
                    results[i].append(part.to_bytes(4, "little"))
                    continue
                waiting.append((i, len(results[i]), part))
                results[i].append(b"")
                size += len(part)
                if size >= PIECE:
                    flush()
                    size = 0
        flush()
        return [b"".join(parts) for parts in results]


def decode_ids(vocabulary: Vocabulary, ids: bytes | None) -> str:
    """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
    tokens = vocabulary.tokens
    found = np.frombuffer(ids or b"", dtype="<u4")
    parts = (b"".join(map(tokens.__getitem__, found[i:i + PIECE].tolist())) for i in range(0, len(found), PIECE))
    return b"".join(parts).decode("utf-8", "replace")


def encode_and_decode(vocabulary: Vocabulary, text: Column, spark: SparkSession) -> Column:
    """Column ``struct<ids, decoded>``: packed ids of every text and the text they stand for.

    One task does both, so that the vocabulary and the texts lie in memory once.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for texts in batches:
            # Results leave in small parts, so that a large batch is held only once.
            for start in range(0, len(texts), 500):
                ids = encoder.encode(t.as_py() for t in texts.slice(start, 500))
                decoded = [decode_ids(shared.value, x) for x in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return F.arrow_udf(run, "ids binary, decoded string")(text)


def tokenize(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again: ``document``, ``ids``, ``n_tokens``, ``decoded``.

    The vocabulary file is read once, where the job is started.  Null and empty
    texts have no tokens and decode to the empty text.
    """
    spark = docs.sparkSession
    tokens = encode_and_decode(load_vocabulary(vocabulary_path), F.col(text_col), spark)
    return packed(docs, tokens.alias("t")).select(
        "document", "t.ids", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"), "t.decoded")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    return tokenize(docs, default_vocabulary()).select(
        "document.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
