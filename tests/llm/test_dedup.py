import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.llm.exact_dedup import exact_duplicates
from shelfwise.llm.line_dedup import dedup_lines
from shelfwise.llm.simhash import band_masks, deal_to_trees, fingerprint_links, group_trees, near_duplicates
from shelfwise.llm.substring_dedup import dedup_substrings


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(F.col("document.doc_id"), *columns).collect()}


def test_repeated_passages_go_but_their_first_occurrence_stays(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            if window in seen:
                gone[s:s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode(), len(words), sum(gone))
    assert by_id(dedup_substrings(docs), "text", "n_words", "n_removed") == expected
    assert sum(n for _, _, n in expected.values()) > 1000


def test_shared_lines_stay_only_in_the_last_document(docs, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    common = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    expected = {}
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if common.get(key(x), i) == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert common
    assert by_id(dedup_lines(docs), "text", "n_lines", "n_dropped") == expected


def equal_texts(texts):
    groups = defaultdict(list)
    for i, text in texts:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}


def test_equal_texts_share_one_identity_whatever_the_block_size(docs, texts):
    for block_chars in (7, 32_768):
        found = exact_duplicates(docs, block_chars=block_chars).drop("text_sha256").collect()
        assert {r[0]: tuple(r)[1:] for r in found} == equal_texts(texts)


def test_blocks_that_share_a_code_are_told_apart(docs, texts):
    def weak_at_first(block, attempt):
        return F.xxhash64(block) % F.lit(3 if attempt == 0 else 1 << 62)

    found = exact_duplicates(docs, code=weak_at_first).drop("text_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == equal_texts(texts)


def test_near_duplicate_groups_equal_those_of_all_pairs(docs, texts):
    prints = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[s:s + 4]) for s in range(max(len(words) - 3, 1))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = {r[0]: (r[1] % (1 << 64), r[2]) for r in near_duplicates(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


def test_crowded_trees_are_split_without_losing_a_link(spark):
    # Variants of one template, at up to eight bits from it, and unrelated fingerprints.
    r = np.random.default_rng(3)
    flips = np.uint64(1) << r.integers(0, 64, (1500, 8)).astype(np.uint64)
    flips[np.arange(8) >= r.integers(1, 9, (1500, 1))] = 0
    prints = np.unique(np.append(np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0xF0E1D2C3B4A59687), r.integers(0, 1 << 63, 200, dtype=np.uint64)))
    table = spark.createDataFrame([(int(p), i) for i, p in enumerate(prints.view(np.int64))], "fingerprint long, node long")
    sizes = [deal_to_trees(table, 4, crowded).groupBy("mask", "bits").count().agg(F.max("count")).first()[0] for crowded in (300, 1 << 14)]
    assert sizes[0] <= 300 < sizes[1]
    found = {tuple(x) for x in connected_components(fingerprint_links(table, 4, 300)).collect()}
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    group = np.arange(len(prints))
    while (lower := np.where(near, group, len(prints)).min(axis=1)).tolist() != group.tolist():
        group = lower
    assert {(n, g) for n, g in found if n != g} == {(i, int(g)) for i, g in enumerate(group) if i != g}
    assert len(set(group.tolist())) > 200


def test_trees_find_all_links_within_the_radius():
    r = np.random.default_rng(1)
    centres = r.integers(0, 1 << 63, 20, dtype=np.uint64)
    flips = (np.uint64(1) << r.integers(0, 64, (400, 3)).astype(np.uint64))
    prints = np.unique(np.bitwise_xor.reduce(flips, axis=1) ^ centres[r.integers(0, 20, 400)])
    group = group_trees(np.zeros(len(prints), dtype=np.int64), prints, 4)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    expected = np.arange(len(prints))
    while True:
        lower = np.array([expected[n].min() for n in near])
        if (lower == expected).all():
            break
        expected = lower
    assert (group == expected).all()


def test_close_fingerprints_agree_on_a_mask_for_any_number_of_them():
    r = np.random.default_rng(2)
    for n in (10, 10**6, 10**9, 10**12):
        masks = band_masks(n, 4)
        for _ in range(200):
            difference = sum(1 << int(b) for b in r.choice(64, 4, replace=False))
            assert any(not difference & m for m in masks)


def test_components_of_a_long_chain(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 900L, 901L"))
    found = dict(connected_components(links).collect())
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_repeated_rows_and_empty_tables(docs, repeated):
    empty = docs.limit(0)
    n = repeated.count()
    for operator in (dedup_substrings, dedup_lines, exact_duplicates):
        assert operator(repeated).count() == n
        assert operator(empty).count() == 0
    assert near_duplicates(repeated).count() == n - 3
    assert near_duplicates(empty).count() == 0
    kept = exact_duplicates(repeated).where("kept")
    assert kept.select("text_sha256").distinct().count() == kept.count()
