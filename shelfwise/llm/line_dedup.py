"""Line deduplication with two Bloom filters.

Every line key is hashed.  Two Bloom filters of a fixed total size record which
hashes were seen once and which twice.  Only lines whose hash is in the second
filter travel on, as digests, to be counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import packed, stored
from shelfwise.session import source_table

SPACE = b" \t\n\x0b\x0c\r"
FILTER_SLICES = 64
SLICE_BITS = 1 << 21  # 64 slices of 256 KiB: the filter that is broadcast takes 16 MiB at most


def line_key(line: bytes) -> bytes:
    """The line without outer white space, A-Z in lower case."""
    return line.strip(SPACE).lower()


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def long_keys(text: bytes, min_chars: int) -> set[bytes]:
    """Digests of the text's distinct line keys of at least ``min_chars`` characters."""
    keys = {k for k in map(line_key, text.split(b"\n")) if len(k) >= min_chars}
    return {digest(k) for k in keys if len(k) >= 4 * min_chars or len(k.decode("utf-8", "replace")) >= min_chars}


def hashes(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8")[::2]


def slices(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(FILTER_SLICES)).astype(np.int64)


def bit_places(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a hash within its slice of the filter."""
    bits = np.uint64(SLICE_BITS)
    return ((h >> np.uint64(8)) % bits).astype(np.int64), ((h >> np.uint64(34)) % bits).astype(np.int64)


def seen_twice(docs: DataFrame, text_col: str, min_chars: int) -> np.ndarray:
    """Second Bloom filter, as bits by slice, over the long lines of all documents.

    Each batch of documents sends its distinct hashes, 8 bytes each, to the task
    that keeps their slice of both filters.  The filters' size is fixed: with
    very many lines more lines are suspected, and none is missed.
    """
    def hash_lines(batches):
        for batch in batches:
            found = [x for text in batch["text"] for x in long_keys(text.as_py(), min_chars)]
            h, n = np.unique(hashes(found), return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "slice": pa.array(slices(h), pa.int32()), "h": pa.array(h.view("<i8")), "again": pa.array(n > 1)})

    def filter_pair(batches):
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            part, h, again = (batch[c].to_numpy(zero_copy_only=False) for c in ("slice", "h", "again"))
            # A batch may hold one hash several times, from several documents' batches.
            order = np.lexsort((h, part))
            part, h, again = part[order], h[order], again[order]
            new = np.append(True, h[1:] != h[:-1])[:len(h)]
            again = np.logical_or.reduceat(again | ~new, np.flatnonzero(new)) if len(h) else again
            part, h = part[new], h[new]
            for s in np.unique(part):
                first = once.setdefault(int(s), np.zeros(SLICE_BITS, dtype=bool))
                second = twice.setdefault(int(s), np.zeros(SLICE_BITS, dtype=bool))
                a, b = bit_places(h[part == s].view("<u8"))
                repeated = again[part == s] | (first[a] & first[b])
                # Two new hashes of this batch can share bits only by chance; that is harmless.
                second[a[repeated]] = second[b[repeated]] = True
                first[a] = first[b] = True
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(list(twice), pa.int32()),
            "bits": pa.array([np.packbits(x).tobytes() for x in twice.values()], pa.binary())})

    rows = (docs.select(F.col(text_col).cast("binary").alias("text")).where("text IS NOT NULL")
            .mapInArrow(hash_lines, "slice int, h bigint, again boolean")
            .repartition("slice").mapInArrow(filter_pair, "slice int, bits binary").collect())
    bits = np.zeros((FILTER_SLICES, SLICE_BITS // 8), dtype=np.uint8)
    for row in rows:
        bits[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def in_filter(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    part = slices(h)
    a, b = bit_places(h)
    return ((bits[part, a >> 3] >> (7 - (a & 7))) & (bits[part, b >> 3] >> (7 - (b & 7))) & 1).astype(bool)


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_docs: int) -> DataFrame:
    """Line keys to drop by document: ``doc_id``, ``keys`` (array of digests)."""
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, text_col, min_chars))

    def suspects(batches):
        for batch in batches:
            owners, found = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                keys = long_keys(text.as_py(), min_chars)
                owners += [doc_id] * len(keys)
                found += keys
            kept = in_filter(twice.value, hashes(found))
            yield pa.RecordBatch.from_pydict({
                "key": pa.array(found, pa.binary()).filter(pa.array(kept)),
                "doc_id": pa.array(owners, pa.int64()).filter(pa.array(kept))})

    lines = stored(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
        .where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(suspects, "key binary, doc_id bigint"),
        "suspected-lines")
    # Counting documents in two steps spreads a line that very many documents hold.
    common = stored(lines.groupBy("key", "doc_id").agg(F.lit(1).alias("one")).groupBy("key")
                    .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
                    .where(F.col("n_docs") >= min_docs).select("key", "keeper"), "common-lines")
    return (lines.join(common, "key").where("doc_id < keeper")
            .groupBy("doc_id").agg(F.collect_set("key").alias("keys")))


def without_lines(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """For each text and the line keys to drop from it: ``text``, ``n_lines``, ``n_dropped``."""
    for texts, keys in batches:
        # Results leave in small parts, so that a large batch is held only once.
        for start in range(0, len(texts), 500):
            rows = []
            for text, dropped in zip(texts.slice(start, 500), keys.slice(start, 500), strict=True):
                lines = (text.as_py() or b"").split(b"\n")
                dropped = set(dropped.as_py() or ())
                kept = [x for x in lines if digest(line_key(x)) not in dropped] if dropped else lines
                rows.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
            text, n_lines, n_dropped = zip(*rows, strict=True)
            yield pa.StructArray.from_arrays([pa.array(text, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             ["text", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that many documents share: ``document``, ``text``, ``n_lines``, ``n_dropped``.

    A line's key is the line without outer white space, A-Z in lower case.  Keys
    of at least ``min_chars`` characters that ``min_docs`` documents hold stay
    only in the document with the largest id among them.  A null or empty text
    has one empty line.  Rows with one id count as one document; rows without an
    id keep all their lines and count for no key.
    """
    drops = repeated_lines(docs, id_col, text_col, min_chars, min_docs)
    strip = F.arrow_udf(without_lines, "text string, n_lines long, n_dropped long")
    rows = packed(docs, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("raw"))
    return (rows.join(drops, "doc_id", "left")
            .select("document", strip("raw", "keys").alias("kept")).select("document", "kept.*"))


def line_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before, lines dropped and digest of what is left, for every document."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
