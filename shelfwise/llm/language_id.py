"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import bounded_sample, held_out, packed
from shelfwise.session import source_table

BUCKETS = 1 << 16
UNDETERMINED = "und"
PIECE = 1 << 17  # characters handled at once, so that a huge text needs little memory


@dataclass
class LanguageModel:
    """``log_prob[b, l]``: log-probability of n-gram bucket ``b`` in language ``l``."""

    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray


def gram_buckets(text: str):
    """Buckets of the 2- and 3-grams of the lower-cased text, piece by piece."""
    text = f" {text.lower()}  "
    for start in range(0, len(text) - 2, PIECE):
        c = np.frombuffer(text[start:start + PIECE + 2].encode("utf-32-le", "replace"), dtype="<u4")
        pair = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA77)
        triple = (pair ^ (pair >> np.uint32(15))) + c[2:] * np.uint32(0xC2B2AE3D)
        for h in (pair, triple):
            yield ((h ^ (h >> np.uint32(13))) * np.uint32(0x27D4EB2F)) >> np.uint32(16)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         smoothing: float = 0.1) -> LanguageModel:
    """Count n-grams by language in ``labelled`` and turn them into log-probabilities.

    Rows without text or language are left out.  What reaches the driver is one
    row per language and bucket at most, whatever the number of documents.
    """
    def count(batches):
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            docs: dict[str, int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                docs[lang] = docs.get(lang, 0) + 1
                for buckets in gram_buckets(text.as_py()):
                    total += np.bincount(buckets, minlength=BUCKETS)
            for lang, total in counts.items():
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * (len(used) + 1), pa.string()),
                    "bucket": pa.array(np.append(used, -1), pa.int32()),
                    "n": pa.array(np.append(total[used], docs[lang]), pa.int64())})

    rows = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .where("lang IS NOT NULL AND text IS NOT NULL")
            .mapInArrow(count, "lang string, bucket int, n bigint")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, bucket, n = rows["lang"].to_pylist(), rows["bucket"].to_numpy(), rows["n"].to_numpy()
    languages = sorted(set(names))
    place = {name: i for i, name in enumerate(languages)}
    column = np.array([place[name] for name in names], dtype=np.int64)
    counts = np.zeros((BUCKETS, len(languages)))
    grams = bucket >= 0
    counts[bucket[grams], column[grams]] = n[grams]
    docs = np.zeros(len(languages))
    docs[column[~grams]] = n[~grams]
    log_prob = np.log(counts + smoothing) - np.log(counts.sum(axis=0) + smoothing * BUCKETS)
    return LanguageModel(languages, np.log(docs / max(docs.sum(), 1)), log_prob.astype(np.float32))


def predict(model: LanguageModel, text: str | None) -> tuple[str | None, float]:
    """Most probable language and its posterior probability.

    A text that is null or has no letter gives ``("und", 0.0)``; for any other, a
    model without languages gives ``(None, 0.0)``.  Equal probabilities go to the
    first language by name.
    """
    if text is None or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    if not model.languages:
        return None, 0.0
    logs = model.log_prior.copy()
    for buckets in gram_buckets(text):
        logs += model.log_prob.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
    best = int(logs.argmax())
    return model.languages[best], float(1 / np.exp(logs - logs[best]).sum())


def language(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """Column ``struct<lang_pred, score>`` for every text, the model being broadcast."""
    shared = spark.sparkContext.broadcast(model)

    def identify(texts: pa.Array) -> pa.Array:
        found = [predict(shared.value, t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())],
            ["lang_pred", "score"])

    return F.arrow_udf(identify, "lang_pred string, score double")(text)


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", sample_rows: int = 20_000) -> DataFrame:
    """Predict the language of every document: ``document``, ``lang_pred``, ``score``.

    The model learns from at most ``sample_rows`` documents that have a language
    and are not held out; ids and given languages never enter a prediction.  An
    empty table gives an empty result; repeated rows get equal predictions.  If no
    document has a language to learn from, texts with letters get null.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull() & ~held_out(F.col(id_col)))
    model = train_language_model(bounded_sample(known, id_col, sample_rows), text_col, lang_col)
    found = packed(docs, language(model, F.col(text_col), docs.sparkSession).alias("found"))
    return found.select("document", "found.*")


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the model could learn from it."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    return identify_languages(docs).select(
        "document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score")
