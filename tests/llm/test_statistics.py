"""Phrases, text scores and source distances against plain versions that count everything."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm.divergence import source_divergence
from shelfwise.llm import phrases
from shelfwise.llm.phrases import FmIndex, mine_phrases, shard_texts
from shelfwise.llm.word_classes import score_texts


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="session", params=["docs", "repeated", "none"])
def table(request, docs):
    return docs.limit(0) if request.param == "none" else request.getfixturevalue(request.param)


def test_index_finds_every_phrase_of_every_length():
    r = np.random.default_rng(1)
    for size in (1, 2, 3, 40, 400):
        text = np.append(r.integers(0, 4, size), 0)
        expected = Counter(tuple(text[i:i + k]) for k in range(2, 6) for i in range(len(text) - k + 1) if all(text[i:i + k]))
        found = {tuple(text[p:p + k]): n for k, places, counts in FmIndex(text).phrases(5) for p, n in zip(places, counts, strict=True)}
        assert found == expected


def test_every_phrase_is_found_once_in_the_shard_of_its_rarest_word():
    r = np.random.default_rng(2)
    for size in (1, 2, 30, 3000):
        text = np.append(r.integers(0, 9, size), 0)
        shard_of = np.array([-1, 0, 0, 1, 1, 2, 3, 3, 5])
        expected = Counter((min(shard_of[list(p)]), *p) for k in range(2, 6) for i in range(len(text) - k + 1) if all(p := tuple(text[i:i + k])))
        found = Counter()
        for shard, own in shard_texts(text, shard_of[text], 5):
            assert own[-1] == 0
            found.update((shard, *p) for k in range(2, 6) for i in range(len(own) - k + 1)
                         if all(p := tuple(own[i:i + k])) and shard in shard_of[list(p)])
        assert found == expected


def expected_phrases(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and frequent[p[i:j]] <= a}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_those_found_by_counting_all(table):
    rows = table.select("lang", "text").collect()
    for least, top in ((3, 10_000), (12, 20)):
        assert sorted(map(tuple, mine_phrases(table, 5, least, top).collect())) == expected_phrases(rows, 5, least, top)


@pytest.mark.parametrize("indexed", [1 << 22, 500])
def test_phrases_of_many_shards_and_of_large_ones(docs, monkeypatch, indexed):
    for name, value in {"BLOCK": 3000, "READ": 700, "DEALT": 1000, "SHARD": 2000, "INDEXED": indexed}.items():
        monkeypatch.setattr(phrases, name, value)
    rows = docs.select("lang", "text").collect()
    assert sorted(map(tuple, mine_phrases(docs, 5, 5, 10_000).collect())) == expected_phrases(rows, 5, 5, 10_000)


def test_scores_of_texts(table):
    learn = F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))
    rows = table.collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", lower(r.text)) + [""] for r in rows]
    count = Counter(w for r, found in zip(rows, words, strict=True) if r.doc_id is None or r.doc_id % 5 != 1 for w in found)
    n, v = sum(count.values()), len(count)
    scored = score_texts(table, learn, dictionary=30, classed=20).collect()
    expected = sorted((r.doc_id or -1, len(found), sum(count[w] > 0 for w in found), n,
                       round(sum(math.log10((count[w] + 0.5) / (n + 0.5 * (v + 1))) for w in found), 4)) for r, found in zip(rows, words, strict=True))
    assert sorted((r.document.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in scored) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in scored)


def test_classes_help_to_foresee_held_out_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    base, score = (score_texts(docs, F.col("doc_id") % 5 != 1).where("document.doc_id % 5 = 1")
                   .agg(F.sum("base_score"), F.sum("score")).first())
    assert score > 0.97 * base


def test_distances_between_sources(table):
    rows = table.select("lang", "source", "text").collect()
    for least, top in ((1, 3), (6, 1000), (10_000, 10)):
        groups, docs = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in rows:
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
            groups[lang or "", source or ""].update(terms)
            docs[lang or ""].update(set(terms))
        expected = []
        for lang in docs:
            kept = [t for t, n in docs[lang].items() if n >= least]

            def rate(count, kept=kept):
                total = sum(count[t] for t in kept)
                return {t: 1 + 1_000_000_000 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

            own = {s: count for (of, s), count in groups.items() if of == lang}
            p, q = {s: rate(c) for s, c in own.items()}, rate(sum(own.values(), Counter()))
            for s in own:
                pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in own if o != s]
                terms = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if own[s][t] and p[s][t] > q[t]]
                expected += [(lang, s, part, item.decode(), -value, i + 1) for part, found in (("pair", pairs), ("term", sorted(terms)[:top]))
                             for i, (value, item) in enumerate(sorted(found))]
        assert sorted(map(tuple, source_divergence(table, least, top).collect())) == sorted(expected)
