"""Near-duplicate groups by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

import re
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.operators.components import connected_components
from shelfwise.session import source_table

SPACE = re.compile(rb"[\t-\r ]")
PIECE = 1 << 20          # bytes of a text split at once
BUCKET = 64              # fingerprints that a tree should hold on average at most
BLOCK_ROWS = 200_000     # rows searched at once
CROWDED = 1 << 14        # fingerprints above which a tree is dealt to smaller ones


def word_pieces(text: bytes):
    """The words of a text, as lists from pieces of about ``PIECE`` bytes."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + PIECE) if len(text) - start > PIECE else None
        end = cut.start() if cut else len(text)
        yield text[start:end].split()
        start = end


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash over all shingles; zero for a text without words."""
    ones, n, words = np.zeros(64, dtype=np.int64), 0, []
    for more in word_pieces((text or b"").lower()):
        words += more
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.append(0, ends[:-1] + 1)
        hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[:len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1:].tolist(), strict=True)], dtype="<u8")
        ones += np.unpackbits(hashed.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(hashed)
        words = words[len(words) - shingle_words + 1:]
    if not n and words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its bits as bigint) of every row."""
    def run(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view("<i8"))], ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, fingerprint bigint"))


def band_masks(n_fingerprints: int, radius: int, agreed: int = 0) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree on at least one.

    With ``radius + k`` blocks of bits, at least ``k`` blocks are untouched by
    ``radius`` differences, so each choice of ``k`` blocks is a mask.  ``k`` grows
    with the number of fingerprints, which keeps the trees small.  Bits in ``agreed``
    are the same in all of them: the others are dealt to blocks, and each mask has both.
    """
    free = [1 << bit for bit in range(64) if not agreed >> bit & 1]
    k = 1
    while k < len(free) - radius and n_fingerprints > BUCKET << (len(free) * k // (radius + k)):
        k += 1
    edges = np.linspace(0, len(free), radius + k + 1).round().astype(int).tolist()
    blocks = [sum(free[a:b]) for a, b in zip(edges, edges[1:])]
    return [agreed + sum(chosen) for chosen in combinations(blocks, k)]


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def build_trees(tree: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees over the fingerprints of each tree number, built level by level.

    The first fingerprint of a group is its node; the others go to the child
    group named by their distance to it.  Returns the roots by tree, and all
    other nodes with ``parent * 65 + distance`` as their sorted edge key.
    """
    items, group, roots = np.arange(len(prints)), tree, None
    keys, nodes = [], []
    while len(items):
        order = np.argsort(group, kind="stable")
        items, group = items[order], group[order]
        first = np.append(True, group[1:] != group[:-1])
        node = items[first]
        if roots is None:
            roots = node
        else:
            keys.append(group[first])
            nodes.append(node)
        parent = node[np.cumsum(first) - 1][~first]
        items = items[~first]
        group = parent * 65 + distance(prints[items], prints[parent])
    edge = np.concatenate(keys) if keys else np.empty(0, np.int64)
    child = np.concatenate(nodes) if nodes else np.empty(0, np.int64)
    order = np.argsort(edge)
    return roots, edge[order], child[order]


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the groups of linked items; ``root`` points at the first item of each group."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while ((up := root[root]) != root).any():
            root = up


def group_trees(tree: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """First item of each item's group; items of one tree within ``radius`` are linked.

    The search goes down from the roots and follows only the edges whose distance
    is within the radius of the query's own distance to the node.
    """
    group = np.arange(len(prints))
    number = np.unique(tree, return_inverse=True)[1]
    roots, edges, children = build_trees(number, prints)
    for start in range(0, len(prints), 4096):
        query = np.arange(start, min(start + 4096, len(prints)))
        node = roots[number[query]]
        while len(query):
            apart = distance(prints[query], prints[node])
            near = apart <= radius
            group = join_groups(group, query[near], node[near])
            low = np.searchsorted(edges, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(edges, node * 65 + np.minimum(apart + radius, 64), side="right") - low
            query = np.repeat(query, count)
            offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            node = children[np.repeat(low, count) + offset]
    return group


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def deal_to_trees(prints: DataFrame, radius: int, crowded: int) -> DataFrame:
    """Fingerprints by tree: ``mask``, ``bits`` (the tree's value under the mask), ``fingerprint``, ``node``.

    A tree of more than ``crowded`` fingerprints, such as the many versions of one template, is
    dealt again by masks over the bits that may still differ.  Any two within ``radius`` meet
    in one of the smaller trees too, so no link is lost.
    """
    def deal(rows: DataFrame, masks) -> DataFrame:
        return (rows.select(F.explode(masks).alias("mask"), "fingerprint", "node")
                .select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"), "fingerprint", "node"))

    dealt, parts = deal(prints, F.array(*(F.lit(signed(m)).cast("long") for m in band_masks(prints.count(), radius)))), []
    while True:
        large = stored(dealt.groupBy("mask", "bits").count().where(F.col("count") > crowded), "crowded-trees")
        # One row a mask, however many fingerprints there are.
        finer = {r["mask"]: band_masks(r["n"], radius, r["mask"] % (1 << 64))
                 for r in large.groupBy("mask").agg(F.max("count").alias("n")).collect() if 64 - (r["mask"] % (1 << 64)).bit_count() > radius}
        if not finer:
            return reduce(DataFrame.union, parts, dealt)
        split = large.where(F.col("mask").isin(list(finer))).select("mask", "bits")
        parts.append(dealt.join(split, ["mask", "bits"], "left_anti"))
        masks = prints.sparkSession.createDataFrame([(m, [signed(f) for f in fs]) for m, fs in finer.items()], "mask long, finer array<long>")
        dealt = stored(deal(dealt.join(split, ["mask", "bits"], "left_semi").join(F.broadcast(masks), "mask").drop("mask"), F.col("finer")).distinct(), "finer-trees")


def fingerprint_links(prints: DataFrame, radius: int, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints with a ``node`` number each.  Every
    mask deals the fingerprints to small trees; a task searches whole trees and
    returns one link a fingerprint at most, not all pairs.
    """
    def search(batches):
        def links(rows):
            tree = np.cumsum(np.append(0, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])))
            several = np.bincount(tree)[tree] > 1
            node, own = rows[3][several], rows[2][several].view("<u8")
            group = group_trees(tree[several], own, radius)
            linked = group != np.arange(len(group))
            return pa.RecordBatch.from_pydict({"a": pa.array(node[linked]), "b": pa.array(node[group[linked]])})

        held = np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if held.shape[1] >= BLOCK_ROWS:
                # The last tree may go on in the next batch.
                whole = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(axis=0))
                if len(whole):
                    yield links(held[:, :whole[-1] + 1].copy())
                    held = held[:, whole[-1] + 1:]
        if held.shape[1]:
            yield links(held)

    return (deal_to_trees(prints, radius, crowded).repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id``, ``fingerprint``, ``component_id``.

    Fingerprints that differ in ``radius`` bits or fewer are linked; a group is
    all that links reach, named by its smallest id.  Texts that are null or hold
    no word have fingerprint zero and are linked like any other.  Rows without an
    id are left out, as nothing could refer to them; repeated rows stay.
    """
    named = stored(fingerprints(docs.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(named.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius))
    found = stored(distinct.join(groups, "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return named.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    docs = source_table(spark, source_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
