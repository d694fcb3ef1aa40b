import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm.bpe import default_vocabulary, load_vocabulary, merge_words, tokenize
from shelfwise.llm.language_id import identify_languages, language_id_job
from shelfwise.llm.mixing import first_words, mix_sources, mixing_job, source_targets, word_count
from shelfwise.llm.nearest import nearest_neighbours
from shelfwise.llm.quality import quality_job, score_quality
from shelfwise.llm.secrets import find_secrets, written
from shelfwise.llm.tables import held_out


def test_tokens_equal_those_of_the_tokenizers_library(spark):
    r = random.Random(1)
    odd = ["", " ", "a  b \n\n c", "<|endoftext|>x<|endoftext|> ", "I'll don't", "\x1c\x85 \xa0c　", "x" * 3000, "日本語😀"]
    odd += ["".join(r.choice(" \n\t  ab's0é²-!　\x85😀") for _ in range(r.randint(1, 40))) for _ in range(500)]
    reference = Tokenizer.from_file(default_vocabulary())
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*odd, None])], "doc_id int, text string")
    for row in tokenize(df, default_vocabulary()).collect():
        text = row["document"]["text"] or ""
        ids = np.frombuffer(row["ids"], dtype="<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False) == text
        assert row["n_tokens"] == len(ids)


def test_no_words_have_no_tokens():
    assert merge_words(load_vocabulary(default_vocabulary()), []) == []


def test_languages_of_held_out_documents(spark, medium, docs):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = language_id_job(spark, medium).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 100 and right > 0.97
    rows = {r[0]: tuple(r)[1:] for r in identify_languages(docs).select("document.doc_id", "document.text", "lang_pred", "score").collect()}
    for text, lang, score in rows.values():
        assert (lang == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= score <= 1
    assert identify_languages(docs.limit(0)).count() == 0


def test_quality_of_held_out_documents(spark, medium, docs):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    found = quality_job(spark, medium).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    right, n = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double")), F.count("*")).first()
    assert n > 50 and right > 0.95
    few = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id bigint, quality int")
    for known in (few, few.limit(0)):
        assert score_quality(docs, known).where("score between 0 and 1").count() == docs.count()


def test_quality_that_lies_only_in_the_words(spark):
    # Invented prose; the poor texts have the same letters' kinds, word lengths and punctuation.
    r = random.Random(6)
    groups = ["the our his her one any".split(), "old red big new low sad".split(), "cat dog man boy cow hen".split(),
              "saw met fed hit got led".split()]
    other = "win buy bet hot sex ads pay tip fun bid vip xxx".split()

    def prose():
        return [r.choice(groups[i]) for _ in range(r.randint(12, 30)) for i in (0, 1, 2, 3, 0, 2)]

    def shuffled():
        words = prose()
        return r.sample(words, len(words))

    def written_out(words):
        # No word twice in a row, and whole sentences of six words.
        words = [w for i, w in enumerate(words) if i == 0 or w != words[i - 1]]
        return " ".join(w + "." * (i % 6 == 5) for i, w in enumerate(words[:len(words) // 6 * 6]))

    for poor in (lambda: [r.choice(other) for _ in prose()], shuffled):
        rows = [(i, written_out(prose() if i % 2 else poor()), i % 2) for i in range(600)]
        df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
        found = score_quality(df.select("doc_id", "text"), df.select("doc_id", "quality")).where(held_out(F.col("document.doc_id")))
        right = [(row["score"] >= 0.5) == row["document"]["doc_id"] % 2 for row in found.collect()]
        assert len(right) > 80 and sum(right) / len(right) > 0.95


def level(sizes: dict, weights: dict) -> dict:
    """Targets by sharing out the excess again and again."""
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-6:
        free = [s for s in sizes if target[s] < 3 * sizes[s] - 1e-9]
        share = left / sum(weights[s] for s in free)
        left = 0.0
        for s in free:
            target[s] += share * weights[s]
            left += max(target[s] - 3 * sizes[s], 0)
            target[s] = min(target[s], 3 * sizes[s])
    return target


def test_targets_share_out_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 0, "c": 4000, "d": 500, "e": 7, "z": 90, None: 3000}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1, 5], strict=True))
    df = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size bigint, n_docs bigint")
    found = {r["source"]: r["target"] for r in source_targets(df).collect()}
    assert found == pytest.approx(level(sizes, weights))


def test_the_mix_takes_the_target_of_every_source(docs, repeated):
    size = word_count(F.col("text"))
    rows = mix_sources(docs, size, shard_levels=3).withColumn("source", F.col("document.source"))
    rows = rows.withColumn("copied", F.expr("aggregate(copies, 0L, (a, c) -> a + c.words)")).cache()
    assert rows.count() == docs.count()
    assert rows.where("taken <> copied OR taken > 3 * size").count() == 0
    for r in rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 1
    shards = [r["count"] for r in rows.select(F.explode("copies.shard").alias("s")).groupBy("s").count().collect()]
    assert len(shards) == 8 and max(shards) - min(shards) <= 1
    again = mix_sources(docs.repartition(5), size, shard_levels=3)
    assert sorted(map(str, again.select("document.doc_id", "copies").collect())) == sorted(map(str, rows.select("document.doc_id", "copies").collect()))
    rows = mix_sources(repeated, size, shard_levels=3).withColumn("source", F.col("document.source"))
    assert rows.count() == repeated.count() and rows.where("taken > 3 * size").count() == 0
    for r in rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 2
    assert mix_sources(docs.limit(0), size).count() == 0


def test_the_mix_is_written_by_shard_in_random_order(spark, medium):
    df = spark.range(4000).selectExpr("id as doc_id", "'a b c' as text", "concat('s', id % 4) as source")
    mixed = corpus_pipeline.mix_by_source(spark, df, "").withColumn("part", F.spark_partition_id()).collect()
    sizes = Counter(r["part"] for r in mixed)
    assert len(sizes) == 64 and max(sizes.values()) - min(sizes.values()) <= 1
    neighbours = list(pairwise(mixed))
    assert sum(a["source"] == b["source"] for a, b in neighbours) < 0.5 * len(mixed)
    assert sum(a["doc_id"] == b["doc_id"] for a, b in neighbours) < 0.01 * len(mixed)
    rows = mixing_job(spark, medium).select("taken", "size", "shards").collect()
    assert all((r["taken"] > 0) == (len(r["shards"]) > 0) and r["taken"] <= r["size"] * len(r["shards"]) for r in rows)


def test_rows_that_are_alike_are_dealt_to_all_shards(spark):
    df = spark.range(4000).selectExpr("cast(null as bigint) as doc_id", "'a b c' as text", "'s' as source")
    rows = mix_sources(df, word_count(F.col("text")), shard_levels=3)
    shards = [r["count"] for r in rows.select(F.explode("copies.shard").alias("s")).groupBy("s").count().collect()]
    assert len(shards) == 8 and min(shards) > 350 and rows.agg(F.sum("taken")).first()[0] == 12_000


def test_first_words_of_a_long_text(spark):
    df = spark.createDataFrame([(" a\t b  c ", 2), ("w " * 50_000, 40_000)], "text string, n bigint")
    found = [r[0] for r in df.select(first_words(F.col("text"), F.col("n"))).collect()]
    assert found == [" a\t b", ("w " * 40_000).rstrip()]


def test_secrets_of_known_forms_and_random_tokens(spark):
    # All secrets here are made up for the test.
    r = random.Random(4)
    random_token = "".join(r.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(60))
    texts = [None, "", "é😀 Password = 'hunter22' api_key:abc token=xyz", "AKIA" + "Z" * 16 + " AKIAshort \x01 " + "0f" * 12,
             f"see {random_token} or ggggggggggggggggggggggg1gggggggggggggggggggggggg", "secret: " + "ab" * 20 + " passwd=a1b2c3"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = dict(find_secrets(df).select("doc_id", written(F.col("spans"))).collect())
    assert found[0] == found[1] == ""
    assert found[2] == "assign:3:23"
    assert found[3] == "access:0:20,hex:33:57"
    assert found[4] == "random:4:64"
    assert found[5] == "assign:0:48,hex:8:48,assign:49:62"
    assert find_secrets(df.limit(0)).count() == 0
    assert re.fullmatch(r"[\w:,]*", ",".join(found.values()))


def test_random_tokens_joined_to_a_name_or_a_path(spark):
    # All secrets here are made up for the test.
    whole, dashed = "q7Zt4LmX9vB2nKc8RwYp3HsD", "q7Zt4LmX9vB2-nKc8RwYp3HsD"
    cases = [("SESSION_SIG=", whole, ""), ("https://a.example/f?sig=", whole, "&n=1"), ("see /get/", dashed, " there"),
             ("/static/files/of/the/user/", dashed, "/raw"), ("SIGNING_SALT_OF_THE_SHOP=", whole, "\nB=2"),
             ("X=", "q7Zt4LmX9vB2nKc8Rw==", ""), ("/" + "w" * 16 + "/" + "w" * 24 + "/", whole, "")]
    df = spark.createDataFrame([(i, "".join(c)) for i, c in enumerate(cases)], "doc_id bigint, text string")
    found = dict(find_secrets(df).select("doc_id", written(F.col("spans"))).collect())
    assert found == {i: f"random:{len(before)}:{len(before + secret)}" for i, (before, secret, _) in enumerate(cases)}


NAMES = """garden summer market report user image button handler service river winter letter number window table paper
    morning school kitchen travel account order customer message session project system update people history language""".split()


def test_names_are_not_secrets_and_random_tokens_are(spark):
    # All names and tokens here are made up for the test.
    r = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(r.choice(letters) for _ in range(24)) for _ in range(1000)]
    names = {"".join(r.choice(NAMES).title() for _ in range(4)) + str(r.randint(0, 99)) for _ in range(1000)}
    names |= {"_".join(r.choice(NAMES) for _ in range(4)) + f"_{r.randint(0, 99)}" for _ in range(500)}
    df = spark.createDataFrame([(0, " ".join(tokens)), (1, " ".join(sorted(names)))], "doc_id int, text string")
    found = dict(find_secrets(df).select("doc_id", F.size("spans")).collect())
    assert found[0] >= 900 and found[1] < 0.05 * len(names), (found, len(names))


def test_a_long_text_full_of_tokens_ends_soon(spark):
    df = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 8000), i -> concat(substr(base64(unhex(sha2(cast(i as string), 256))), 1, 39), '7')), ' ')").alias("text"))
    start = time.monotonic()
    assert find_secrets(df).select(F.size("spans")).first()[0] > 5_000
    assert time.monotonic() - start < 60


def test_neighbours_equal_those_of_all_distances(spark):
    r = np.random.default_rng(3)
    vectors = r.standard_normal((300, 12)).astype(np.float32)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] + [1.0] * 11), (903, [None] + [1.0] * 11), (904, [1.0, 2.0]), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = nearest_neighbours(df, df.where("vec_id % 50 = 0 OR vec_id >= 900"), k=7).orderBy("query_id", "rank").collect()
    v = vectors.astype(np.float64)
    expected = [(q, n + 1, i, d) for q in range(0, 300, 50) for n, (d, i) in enumerate(sorted(
        (float(np.sqrt(((v[q] - v[i]) ** 2).sum())), i) for i in range(300) if i != q)[:7])]
    assert [tuple(x) for x in found] == expected
    twice = nearest_neighbours(df.union(df).union(df), df.where("vec_id % 50 = 0").union(df.where("vec_id = 0")), k=7)
    assert [tuple(x) for x in twice.orderBy("query_id", "rank").collect()] == expected
    assert nearest_neighbours(df.limit(0), df).count() == nearest_neighbours(df, df.limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    r = random.Random(8)
    a, b, c, d, e = (" ".join(str(r.random()) for _ in range(50)) for _ in range(5))
    rows = [(5, a), (5, a), (3, a), (None, a), (None, b), (None, b), (None, c), (7, d), (7, e), (7, e)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, a), (None, b), (None, c), (7, d), (7, e)]))


def test_texts_with_letters_stay_without_known_languages(spark, docs, texts):
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unknown, "").select("doc_id", "lang").collect()
    assert sorted(kept) == [(i, None) for i, t in texts if any(map(str.isalpha, t or ""))]


def test_pipeline_keeps_columns_and_applies_every_stage(spark, docs, repeated, tmp_path):
    for table in (docs, repeated, docs.limit(0)):
        step = table
        for _, stage in corpus_pipeline.STAGES[:-1]:
            step = stage(spark, step, str(tmp_path))
            assert step.columns == docs.columns
        tokens = corpus_pipeline.STAGES[-1][1](spark, step, str(tmp_path))
        assert tokens.where("n_tokens = 0").count() == 0
        assert (tokens.count() > 0) == (not table.isEmpty())
