"""Nearest neighbours by a block matrix join with quantised tiles.

Query blocks meet candidate blocks.  In each tile the vectors' 8-bit forms give
all distances up to a known error; only pairs that may be among the nearest are
computed from the original vectors.  Heaps merge the tiles' results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored
from shelfwise.session import source_table

CANDIDATES = 4096  # vectors in a candidate block
QUERIES = 1024     # vectors in a query block
GROUP_BYTES = 1 << 26  # queries that are broadcast at once
BLOCK = "dims int, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack ``id`` and ``vector`` into blocks of up to ``size`` rows of one dimension."""
    def pack(batches):
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(dims, parts):
            ids, rows = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            return pa.RecordBatch.from_pydict({"dims": pa.array([dims], pa.int32()), "ids": [ids.tobytes()],
                                               "vectors": [rows.tobytes()]})

        for batch in batches:
            ids, dims = batch["id"].to_numpy(), pc.list_value_length(batch["vector"]).to_numpy()
            for d in np.unique(dims):
                at = np.flatnonzero(dims == d)
                rows = batch["vector"].take(pa.array(at)).flatten().to_numpy().astype("<f8").reshape(-1, d)
                for start in range(0, len(at), size):
                    held.setdefault(int(d), []).append((ids[at[start:start + size]], rows[start:start + size]))
                    if sum(len(i) for i, _ in held[int(d)]) >= size:
                        yield block(int(d), held.pop(int(d)))
        for d, parts in held.items():
            yield block(d, parts)

    return vectors.mapInArrow(pack, BLOCK)


def block_groups(table: DataFrame) -> Iterator[list[Row]]:
    """The blocks of a table in groups of about ``GROUP_BYTES``; the driver holds one group at a time."""
    group, size = [], 0
    for block in table.toLocalIterator():
        group.append(block)
        size += len(block["vectors"])
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def quantise(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors with their scale, their length, and the length of what rounding lost."""
    scale = np.abs(rows).max(axis=1) / 127
    small = np.rint(rows / np.maximum(scale, 1e-300)[:, None]).astype(np.int8)
    restored = small * scale[:, None]
    return small, scale, np.linalg.norm(restored, axis=1), np.linalg.norm(rows - restored, axis=1)


def nearest_in_tile(query_ids, queries, ids, rows, k: int):
    """For each query its ``k`` nearest rows of the tile, as (query position, row position, distance)."""
    a, a_scale, a_norm, a_lost = quantise(queries)
    b, b_scale, b_norm, b_lost = quantise(rows)
    # Sums of 8-bit products stay exact in single precision up to 1040 dimensions.
    kind = np.float32 if queries.shape[1] <= 1040 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * a_scale[:, None] * b_scale
    about = np.sqrt(np.maximum(a_norm[:, None] ** 2 + b_norm ** 2 - 2 * product, 0))
    slack = a_lost[:, None] + b_lost + 1e-6 * (a_norm[:, None] + b_norm)
    own = query_ids[:, None] == ids
    upper = np.where(own, np.inf, about + slack)
    # Rows that share an id fill one place only.
    places = min(k * np.unique(ids, return_counts=True)[1].max(), upper.shape[1])
    limit = np.partition(upper, places - 1, axis=1)[:, places - 1]
    q, r = np.nonzero((about - slack <= limit[:, None]) & ~own)
    exact = np.concatenate([np.empty(0), *(
        np.sqrt(((queries[q[i:i + 65536]] - rows[r[i:i + 65536]]) ** 2).sum(axis=1)) for i in range(0, len(q), 65536))])
    order = np.lexsort((exact, ids[r], q))
    q, r, exact = q[order], r[order], exact[order]
    nearest = np.append(True, (np.diff(q) != 0) | (np.diff(ids[r]) != 0))[:len(q)]
    q, r, exact = q[nearest], r[nearest], exact[nearest]
    order = np.lexsort((ids[r], exact, q))
    q, r, exact = q[order], r[order], exact[order]
    starts = np.searchsorted(q, q)
    keep = np.arange(len(q)) - starts < k
    return q[keep], r[keep], exact[keep]


def nearest_neighbours(candidates: DataFrame, queries: DataFrame, k: int = 10,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates nearest to each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the distance
    in double precision), ties going to the smaller id.  A candidate with the
    query's own id is left out, and so are rows without an id and vectors that are
    null, zero or not finite.  Vectors meet only vectors of their own length.
    Nothing is missed: bounds on the rounding error decide what is recomputed.
    Rows that share an id are one candidate, or one query, as near as their nearest vector.

    Queries are broadcast in groups of a fixed size, and the candidates are read once for each group.
    """
    def packed_vectors(df, size):
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return blocks(rows.where(F.col("id").isNotNull() & usable(F.col("vector"))), size)

    def unpacked(block):
        return np.frombuffer(block["ids"], dtype="<i8"), np.frombuffer(block["vectors"], dtype="<f8").reshape(-1, block["dims"])

    def tiles(group):
        def search(batches):
            for batch in batches:
                for block in batch.to_pylist():
                    ids, rows = unpacked(block)
                    for query_ids, queries in (unpacked(b) for b in group.value if b["dims"] == block["dims"]):
                        q, r, distance = nearest_in_tile(query_ids, queries, ids, rows, k)
                        yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "score": distance, "vec_id": ids[r]})

        return search

    def merge(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for query, found in groupby(rows, key=itemgetter(0)):
            nearest: dict[int, float] = {}
            for _, score, vec_id in found:
                nearest[vec_id] = min(score, nearest.get(vec_id, score))
            best = heapq.nsmallest(k, ((score, vec_id) for vec_id, score in nearest.items()))
            yield pa.RecordBatch.from_pydict({
                "query_id": pa.array([query] * len(best), pa.int64()), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                "vec_id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([s for s, _ in best], pa.float64())})

    spark, kind = candidates.sparkSession, "query_id bigint, score double, vec_id bigint"
    query_blocks = stored(packed_vectors(queries, QUERIES), "query-blocks")
    found = spark.createDataFrame([], kind)
    for group in block_groups(query_blocks):
        found = found.union(packed_vectors(candidates, CANDIDATES).mapInArrow(tiles(spark.sparkContext.broadcast(group)), kind))
    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(merge, "query_id bigint, rank int, vec_id bigint, score double"))


def nearest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector, among all vectors."""
    vectors = source_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
