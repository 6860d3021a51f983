"""Exact top-k search by inner product with a KD-tree for each shard.

Every shard sorts its vectors into a tree of median splits whose nodes keep
tight bounding boxes. A query first searches the shard it lives in. The k-th
score found there goes along to all other shards, where boxes that can't beat
it are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.session import cut_lineage

SHARD_ROWS = 16_384
LEAF_ROWS = 256
# Shards whose queries one task searches for together.
QUERY_SHARDS = 32


class BoxTree:
    """A complete binary tree: node i has the children 2i + 1 and 2i + 2 and
    holds the rows between two bounds that follow from its place."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order, self.bounds, level = np.arange(len(ids)), [(0, len(ids))], [(0, len(ids))]
        while max(b - a for a, b in level) > leaf_rows:
            below = []
            for a, b in level:
                part, middle = vectors[order[a:b]], (b - a) // 2
                if b - a > 1:
                    widest = np.argmax(part.max(0) - part.min(0)) if part.shape[1] else None
                    order[a:b] = order[a:b] if widest is None else order[a:b][np.argpartition(part[:, widest], middle)]
                below += [(a, a + middle), (a + middle, b)]
            level = below
            self.bounds += level
        self.ids, self.vectors = ids[order], vectors[order]
        empty = np.zeros(vectors.shape[1])
        self.low = np.array([self.vectors[a:b].min(0) if a < b else empty for a, b in self.bounds])
        self.high = np.array([self.vectors[a:b].max(0) if a < b else empty for a, b in self.bounds])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, least: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query at most k (scores, ids), best first, that reach the
        score ``least``; the entry with the query's own id is left out."""
        # The largest inner product that any point of a box can have.
        limits = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return [self._search_one(q, i, k, floor, limit) for q, i, floor, limit in zip(queries, own, least, limits, strict=True)]

    def _search_one(self, query: np.ndarray, own: int, k: int, floor: float, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        queue = [(-limits[0], 0)]
        while queue:
            limit, node = heapq.heappop(queue)
            if -limit < floor:
                break
            if 2 * node + 1 < len(self.bounds):
                for child in (2 * node + 1, 2 * node + 2):
                    if limits[child] >= floor:
                        heapq.heappush(queue, (-limits[child], child))
                continue
            a, b = self.bounds[node]
            found = self.vectors[a:b] @ query
            good = (found >= floor) & (self.ids[a:b] != own)
            if good.any():
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[a:b][good]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
                if len(scores) == k:
                    floor = max(floor, scores[-1])
        return scores, ids


_SHARD = "shard int, dims int, ids binary, vectors binary, query_ids binary, least binary, found array<struct<query_id: bigint, vec_id: bigint, score: bigint>>"
_FOUND = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))


def _rows(query_ids: np.ndarray, results: list[tuple[np.ndarray, np.ndarray]]) -> list[dict]:
    return [{"query_id": q, "vec_id": i, "score": int(s)} for q, (scores, ids) in zip(query_ids.tolist(), results, strict=True) for s, i in zip(scores, ids.tolist(), strict=True)]


def _shard_task(k: int, leaf_rows: int):
    """Builds the trees of a shard, one for each length of vector, and
    searches them for the shard's own queries."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("query", "descending")])
        ids, lists = rows.column("id").to_numpy(), rows.column("vector").combine_chunks()
        first = np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
        sizes, out = np.diff(lists.offsets.to_numpy()), []
        for dims in np.unique(sizes[first]):
            own = np.flatnonzero(first & (sizes == dims))
            vectors = lists.take(pa.array(own)).flatten().to_numpy().astype(float).reshape(len(own), dims)
            tree = BoxTree(ids[own], vectors, leaf_rows)
            asked = np.isin(tree.ids, ids[own][rows.column("query").to_numpy()[own]])
            queries, query_ids = tree.vectors[asked], tree.ids[asked]
            results = tree.search(queries, query_ids, k, np.full(len(queries), -np.inf))
            least = np.array([s[-1] if len(s) == k else -np.inf for s, _ in results])
            # Queries first: their vectors go to the other shards.
            order = np.argsort(~asked, kind="stable")
            out.append(
                {
                    "shard": rows.column("shard")[0].as_py(), "dims": int(dims), "ids": tree.ids[order].tobytes(), "vectors": tree.vectors[order].tobytes(),
                    "query_ids": query_ids.tobytes(), "least": least.tobytes(), "found": _rows(query_ids, results),
                }
            )
        kinds = [("shard", pa.int32()), ("dims", pa.int32()), *[(n, pa.binary()) for n in ("ids", "vectors", "query_ids", "least")], ("found", _FOUND)]
        return pa.Table.from_pylist(out, pa.schema(kinds))

    return build


def _search_task(k: int, leaf_rows: int):
    """Searches the tree of one shard for queries of other shards."""

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[dict] = []
        if len(shard) and len(queries):
            row = shard.select(["dims", "ids", "vectors"]).to_pylist()[0]
            tree = BoxTree(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"], float).reshape(-1, row["dims"]), leaf_rows)
            for block in queries.select(["query_ids", "query_vectors", "least"]).to_pylist():
                ids = np.frombuffer(block["query_ids"], np.int64)
                vectors = np.frombuffer(block["query_vectors"], float).reshape(len(ids), row["dims"])
                out += _rows(ids, tree.search(vectors, ids, k, np.frombuffer(block["least"], float)))
        return pa.Table.from_pylist(out, pa.schema(list(_FOUND.value_type)))

    return search


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 5, id: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: for every row
    where ``is_query`` holds, the k other rows with the largest inner product.

    Each component x counts as floor(256 * x); scores are exact as long as
    they stay below 2^53. Ties go to the smaller id; a query with fewer
    candidates gets all of them. Vectors that are null or empty, or hold null
    or non-finite components, take no part, nor do rows without an id. Only
    vectors of equal length are compared. Rows that share an id are one
    entry, with any one of their vectors. Other columns are ignored.
    """
    value = F.transform(vector, lambda x: x.cast("double"))
    broken = F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col(id).isNotNull() & (F.size(vector) > 0) & ~broken)
    shards = -(-max(1, usable.count()) // shard_rows)
    entries = usable.select(
        F.pmod(F.xxhash64(id), F.lit(shards)).cast("int").alias("shard"),
        F.col(id).cast("bigint").alias("id"),
        F.transform(value, lambda x: F.floor(x * 256).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    )
    trees = cut_lineage(entries.groupBy("shard").applyInArrow(_shard_task(k, leaf_rows), _SHARD))
    found = trees.select(F.explode("found").alias("f")).select("f.*")
    # Every block of queries goes to each other shard; a shard takes them in
    # groups of bounded size.
    groups = -(-shards // QUERY_SHARDS)
    asked = trees.where(F.length("query_ids") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("to"), "shard", "dims", "query_ids", "least", F.expr("substring(vectors, 1, length(query_ids) * dims)").alias("query_vectors")
    )
    asked = asked.where("to != shard").select(F.col("to").alias("shard"), "dims", (F.col("shard") % groups).alias("group"), "query_ids", "query_vectors", "least")
    targets = trees.select("shard", "dims", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "ids", "vectors")
    keys = ["shard", "dims", "group"]
    others = targets.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search_task(k, leaf_rows), "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
