"""Quality classifier: labelled neighbours in a latent-semantic space vote."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import bounded_sample, held_out, packed
from shelfwise.session import source_table

# Terms by group: shapes (neighbouring kinds of character), hashed words, hashed word pairs.
SHAPES = 1 << 12
WORD_BITS = 15
GROUPS = (0, SHAPES, SHAPES + (1 << WORD_BITS), SHAPES + (2 << WORD_BITS))
TERMS = GROUPS[-1]
REPEATED_WORD = SHAPES - 1
PIECE = 1 << 17  # characters handled at once

# Letters, capitals, digits and white space stand for their kind; other ASCII
# characters for themselves; all characters beyond ASCII for a letter.
KINDS = np.arange(128, dtype=np.uint32)
KINDS[ord("a"):ord("z") + 1] = ord("a")
KINDS[ord("A"):ord("Z") + 1] = ord("A")
KINDS[ord("0"):ord("9") + 1] = ord("0")
# Whether a character belongs to a word; the last entry stands for all from there on.
IN_WORD = np.array([unicodedata.category(chr(c))[0] in "LMN" for c in range(0xFFFF)] + [True])


@dataclass
class QualityModel:
    """Term weights, the projection to the latent space, and labelled unit vectors in it."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the lower-cased words; in scripts without spaces each character is a word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    inside = IN_WORD[np.minimum(codes, 0xFFFF)]
    alone = (codes >= 0x3040) & (codes < 0xAC00)
    first = inside & (np.append(True, ~inside[:-1] | alone[:-1]) | alone)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint32)
    place = (np.arange(len(codes)) - starts[np.cumsum(first) - 1]).astype(np.uint32)
    mixed = (codes + place * np.uint32(0x9E3779B1)) * np.uint32(0x85EBCA77)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
    return np.add.reduceat(np.where(inside, mixed, np.uint32(0)), starts, dtype=np.uint32)


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's terms in order, and the count of each.

    Terms are its words, pairs of neighbouring words, up to three neighbouring
    kinds of character, and words that repeat the word before them.
    """
    counts = np.zeros(TERMS, dtype=np.float32)
    shapes, words, pairs = (counts[a:b] for a, b in pairwise(GROUPS))
    text = text or ""
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE + 2]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype="<u4")
        kinds = np.where(codes < 128, KINDS[np.minimum(codes, 127)], np.uint32(ord("a")))
        pair = kinds[:-1] * np.uint32(131) + kinds[1:]
        for h in (kinds, pair, pair[:-1] * np.uint32(131) + kinds[2:] if len(kinds) > 2 else kinds[:0]):
            shapes += np.bincount((h * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=SHAPES)
        split = piece.split()
        counts[REPEATED_WORD] += sum(map(str.__eq__, split, split[1:]))
        word = word_hashes(piece[:PIECE])
        for group, h in ((words, word), (pairs, word[:-1] * np.uint32(0x27D4EB2F) + word[1:])):
            group += np.bincount((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - WORD_BITS), minlength=1 << WORD_BITS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def weighted(terms: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a text's terms; each group of terms has the same length as a whole."""
    row = np.sqrt(counts) * weights[terms]
    for a, b in pairwise(np.searchsorted(terms, GROUPS)):
        row[a:b] /= max(np.linalg.norm(row[a:b]), 1e-12)
    return row


def project(rows: list[tuple[np.ndarray, np.ndarray]], basis: np.ndarray) -> np.ndarray:
    """Product of the sparse rows (terms and their values) with ``basis``."""
    return np.stack([values @ basis[terms] for terms, values in rows])


def fit(counted: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, dimensions: int = 48, seed: int = 5) -> QualityModel:
    """Latent space by a randomised singular value decomposition of the weighted counts."""
    n = len(counted)
    found = np.zeros(TERMS)
    for terms, _ in counted:
        found[terms] += 1
    weights = (np.log((1 + n) / (1 + found)) + 1).astype(np.float32)
    rows = [(terms, weighted(terms, counts, weights)) for terms, counts in counted]

    def back(right: np.ndarray) -> np.ndarray:
        total = np.zeros((TERMS, right.shape[1]), dtype=np.float32)
        for (terms, values), r in zip(rows, right.astype(np.float32), strict=True):
            total[terms] += np.outer(values, r)
        return total

    k = min(dimensions, n, TERMS)
    basis = back(np.random.default_rng(seed).standard_normal((n, min(k + 10, n))))
    for _ in range(4):
        basis = np.linalg.qr(back(project(rows, np.linalg.qr(basis)[0])))[0]
    values = np.linalg.svd(project(rows, basis), full_matrices=False)[2]
    projection = (basis @ values.T)[:, :k].astype(np.float32)
    return QualityModel(weights, projection, unit(project(rows, projection)), labels)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vote(model: QualityModel, counted: list[tuple[np.ndarray, np.ndarray]], neighbours: int) -> np.ndarray:
    """Share of label 1 among the nearest labelled vectors, weighted by similarity."""
    if not len(model.labels):
        return np.full(len(counted), 0.5)
    rows = [(terms, weighted(terms, counts, model.weights)) for terms, counts in counted]
    similar = unit(project(rows, model.projection)) @ model.vectors.T
    k = min(neighbours, len(model.labels))
    nearest = np.argpartition(-similar, k - 1, axis=1)[:, :k]
    weight = np.maximum(np.take_along_axis(similar, nearest, axis=1), 1e-6).astype(np.float64) ** 8
    return np.clip((weight * model.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                        sample_rows: int) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents.

    Only the sampled documents' term counts reach the driver.
    """
    def count(batches):
        for batch in batches:
            rows = [term_counts(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({
                "label": batch["label"], "terms": pa.array([terms for terms, _ in rows], pa.list_(pa.int32())),
                "counts": pa.array([counts for _, counts in rows], pa.list_(pa.float32()))})

    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
    sample = bounded_sample(known, id_col, sample_rows).groupBy(id_col).agg(F.max(label_col).cast("double").alias("label"))
    found = (docs.select(id_col, F.col(text_col).alias("text")).join(sample, id_col).orderBy(F.xxhash64(id_col))
             .select("text", "label").mapInArrow(count, "label double, terms array<int>, counts array<float>").toArrow())
    counted = [(terms.values.to_numpy(), n.values.to_numpy()) for terms, n in zip(found["terms"], found["counts"], strict=True)]
    labels_found = found["label"].to_numpy()
    if not len(labels_found):
        return QualityModel(np.ones(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), labels_found)
    return fit(counted, labels_found)


def quality(model: QualityModel, text: Column, spark: SparkSession, neighbours: int) -> Column:
    """Score of every text; the model, of a size that the sample bounds, is broadcast."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = [np.empty(0)]
        for start in range(0, len(texts), 500):
            counted = [term_counts(t.as_py()) for t in texts.slice(start, 500)]
            parts.append(vote(shared.value, counted, neighbours))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(score, "double")(text)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_rows: int = 4000, neighbours: int = 15) -> DataFrame:
    """Score every document: ``document`` and ``score`` (0 to 1, higher for label 1).

    Learns from at most ``sample_rows`` labelled documents that are not held out;
    only the text enters a score.  Null counts as the empty text, which is scored
    like any other; without labelled documents every score is 0.5.
    """
    model = train_quality_model(docs, labels, id_col, text_col, label_col, sample_rows)
    return packed(docs, quality(model, F.col(text_col), docs.sparkSession, neighbours).alias("score"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good (0.3 or more)."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, source_table(spark, source_dir, "labels").select("doc_id", "quality"))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
