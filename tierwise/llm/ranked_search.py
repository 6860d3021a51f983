"""Ranked search for whole texts, by terms and their frequency.

Documents are dealt to shards. In a shard, each term's posting list is cut into
blocks of similar documents, and each block has a summary: the largest impact
of every term among its documents. The impacts of a query's terms in a summary
add up to the most that any of its documents can score, so a block is skipped
only if that can't reach the results found so far.

A first search of a few shards gives every query a score that its results must
reach, which lets the others skip most blocks from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.text_arrays import byte_table, slices, utf8, words
from tierwise.session import cut_lineage

SHARD_DOCS = 8192
# Queries that one task answers together.
GROUP_QUERIES = 512
BLOCK_DOCS = 64
# Of so many shards one is searched first.
FIRST_OF = 64

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_INSIDE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
# Size of the map of terms that queries have.
_WANTED_BITS = 1 << 21
_SKETCH = 24


def _count_terms(wanted: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Distinct terms of each text, as hashes, with how often they occur, and
    the number of all its terms. ``wanted`` leaves out terms whose last bits
    no query has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for lo, hi in slices(offsets):
                *_, terms, first = words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], _INSIDE)
                n = np.diff(first)
                owner, terms = np.repeat(np.arange(hi - lo), n), terms.view(np.int64)
                if wanted is not None:
                    kept = wanted[terms & (_WANTED_BITS - 1)]
                    owner, terms = owner[kept], terms[kept]
                order = np.lexsort((terms, owner))
                owner, terms = owner[order], terms[order]
                new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])]) if len(terms) else np.zeros(0, int)
                at = pa.array(np.searchsorted(owner[new], np.arange(hi - lo + 1)), pa.int32())
                times = np.diff(np.r_[new, len(terms)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n.astype(np.int64)), pa.ListArray.from_arrays(at, pa.array(terms[new])), pa.ListArray.from_arrays(at, pa.array(times))],
                    ["id", "n", "terms", "times"],
                )

    return count


def _terms(table: DataFrame, id: str, text: str, wanted: np.ndarray | None = None) -> DataFrame:
    kind = table.schema[id].dataType.simpleString()
    return table.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(_count_terms(wanted), f"id {kind}, n bigint, terms array<bigint>, times array<bigint>")


def _wanted(asked: DataFrame) -> np.ndarray:
    """Which last bits the terms of all queries have: a map of fixed size,
    however many terms there are."""
    bit = F.col("term").bitwiseAND(_WANTED_BITS - 1) + 1
    maps = asked.groupBy(F.bitmap_bucket_number(bit).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(_WANTED_BITS, bool)
    for r in maps:
        part = np.unpackbits(np.frombuffer(bytes(r["bits"]), np.uint8), bitorder="little")
        out[(r["at"] - 1) * len(part) : r["at"] * len(part)] = part
    return out


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its end, and where each range begins
    among them (one entry more than ranges)."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts), at


class BlockedLists:
    """The documents of a shard: for each term its blocks with their
    summaries, and for each document its terms with their impacts.
    ``queries`` are the terms of each query; a term's summaries hold those
    terms that some query has beside it."""

    def __init__(self, at: np.ndarray, terms: np.ndarray, impacts: np.ndarray, queries: list[np.ndarray], width: int, block_docs: int = BLOCK_DOCS):
        self.at, self.terms, self.impacts, self.queries, self.block_docs = at, terms.astype(np.int32), impacts, queries, block_docs
        asked = np.concatenate(queries)
        order = np.argsort(asked, kind="stable")
        self.asking = np.repeat(np.arange(len(queries)), [len(q) for q in queries])[order]
        self.asking_at = np.searchsorted(asked[order], np.arange(width + 1))
        owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
        order = np.argsort(terms, kind="stable")
        self.listed, self.list_at = owner[order], np.searchsorted(terms[order], np.arange(width + 1))
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, terms, impacts)
        # Documents are compared by a short signed sum of their impacts.
        place = np.random.default_rng(5).integers(0, 2 * _SKETCH, width)
        sums = np.bincount(owner * _SKETCH + place[terms] // 2, impacts * (place[terms] % 2 * 2.0 - 1), (len(at) - 1) * _SKETCH).reshape(-1, _SKETCH)
        self.sketch = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple[np.ndarray, ...]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents in order of blocks, where each block begins, and
        the summaries by term and block. Made when a query first needs them."""
        if term not in self.blocks:
            docs, size = self.listed[self.list_at[term] : self.list_at[term + 1]], self.block_docs
            centre = docs[size // 2 :: size] if len(docs) > size else docs[:1]
            nearest = np.argmax(self.sketch[docs] @ self.sketch[centre].T, 1)
            order = np.argsort(nearest, kind="stable")
            docs, nearest = docs[order], nearest[order]
            since = np.arange(len(docs)) - np.searchsorted(nearest, nearest)
            begins = np.append(np.flatnonzero(since % size == 0), len(docs))
            beside = np.zeros(len(self.most), bool)
            for i in self.asking[self.asking_at[term] : self.asking_at[term + 1]]:
                beside[self.queries[i]] = True
            entries, at = _ranges(self.at[docs], self.at[docs + 1])
            block = np.repeat(np.arange(len(begins) - 1), np.diff(at[begins]))
            kept = beside[self.terms[entries]]
            entries, block = entries[kept], block[kept]
            keys = self.terms[entries].astype(np.int64) * (len(begins) - 1) + block
            order = np.argsort(keys)
            keys = keys[order]
            new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            self.blocks[term] = docs, begins, keys[new], np.maximum.reduceat(self.impacts[entries][order], new)
        return self.blocks[term]

    def bounds(self, term: int, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The most that a document of each block can score by ``terms``."""
        _, begins, keys, most = self.blocks_of(term)
        n = len(begins) - 1
        entries, at = _ranges(np.searchsorted(keys, terms * n), np.searchsorted(keys, (terms + 1) * n))
        out = np.zeros(n, np.int64)
        np.add.at(out, keys[entries] % n, most[entries] * np.repeat(times, np.diff(at)))
        return out

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the best k that reach ``least``; of
        equal ones those that come first."""
        order = np.argsort(-self.most[terms] * times, kind="stable")
        terms, times = terms[order], times[order]
        ahead = np.cumsum((self.most[terms] * times)[::-1])[::-1]
        weight = np.zeros(len(self.most), np.int64)
        weight[terms] = times
        seen = np.zeros(len(self.at) - 1, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for i, term in enumerate(terms):
            # Documents without the terms before this one score no more.
            if ahead[i] < least or not self.most[term]:
                break
            docs, begins, *_ = self.blocks_of(term)
            bounds = self.bounds(term, terms[i:], times[i:])
            queue, step = np.argsort(-bounds, kind="stable"), 2
            while len(queue) and bounds[queue[0]] >= least:
                now, queue, step = queue[:step], queue[step:], 2 * step
                now = now[bounds[now] >= least]
                found = docs[_ranges(begins[now], begins[now + 1])[0]]
                found = found[~seen[found]]
                seen[found] = True
                entries, at = _ranges(self.at[found], self.at[found + 1])
                sums = np.concatenate([[0], np.cumsum(self.impacts[entries] * weight[self.terms[entries]])])
                got = sums[at[1:]] - sums[at[:-1]]
                good = got >= least
                best, scores = np.concatenate([best, found[good]]), np.concatenate([scores, got[good]])
                if len(best) >= k:
                    top = np.lexsort((best, -scores))[:k]
                    best, scores = best[top], scores[top]
                    least = max(least, int(scores[-1]))
        return best, scores


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def _search_task(k: int, block_docs: int):
    """Answers a group of queries from the documents of one shard."""

    def search(docs: pa.Table, queries: pa.Table) -> pa.Table:
        kinds = [("query", queries.schema.field("query").type), ("item_id", queries.schema.field("item_id").type), ("doc_id", docs.schema.field("id").type), ("score", pa.int64())]
        own: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if len(docs) and len(queries):
            docs = docs.sort_by("id")
            asked, asked_at = _flat(queries.column("terms"))
            known, first = np.unique(asked, return_index=True)
            weights = _flat(queries.column("weights"))[0][first]
            columns, times = np.searchsorted(known, asked), _flat(queries.column("times"))[0]
            terms, at = _flat(docs.column("terms"))
            often, length = _flat(docs.column("times"))[0], np.repeat(docs.column("m").to_numpy(), np.diff(at))
            column = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            impacts = weights[column] * ((1_000_000_000 * often) // (1000 * often + 12 * length))
            good = (known[column] == terms) & (impacts > 0)
            at = np.concatenate([[0], np.cumsum(good)])[at]
            parts = np.split(columns, asked_at[1:-1])
            lists = BlockedLists(at, column[good], impacts[good], parts, len(known), block_docs)
            found = []
            for i, least in enumerate(queries.column("least").to_pylist()):
                best, scores = lists.search(parts[i], times[asked_at[i] : asked_at[i + 1]], k, max(1, least or 1))
                found.append((np.full(len(best), i), best, scores))
            own = [np.concatenate(x) for x in zip(*found, strict=True)]
        i, best, scores = own
        rows = [queries.column("query").take(pa.array(i)), queries.column("item_id").take(pa.array(i)), docs.column("id").take(pa.array(best)), pa.array(scores)]
        return pa.Table.from_arrays(rows, schema=pa.schema(kinds))

    return search


def ranked(documents: DataFrame, items: DataFrame, *, k: int = 20, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", shard_docs: int = SHARD_DOCS, group_queries: int = GROUP_QUERIES, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: for each row of
    ``items`` the k documents that score highest for its text.

    A term's weight falls with the number of documents that hold it; its share
    of the score rises with its frequency in a document and falls with the
    document's length. Only whole numbers are added, so equal documents have
    equal scores, and ties go to the smaller id. Documents that share no term
    with an item are not among its results.

    Null and empty texts have no terms. Documents without an id can't be
    returned, but count in the weights. Rows that repeat an id are documents,
    or items, of their own. Other columns are ignored. Terms are told apart by
    64-bit hashes.
    """
    queries = cut_lineage(_terms(items, item, item_text).where("n > 0").withColumn("query", F.monotonically_increasing_id()))
    asked = queries.select("query", F.col("id").alias("item_id"), F.explode(F.arrays_zip("terms", "times")).alias("t")).select("query", "item_id", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))
    docs = cut_lineage(_terms(documents, id, text, _wanted(asked)).where("n > 0"))
    count, length = docs.agg(F.count("*"), F.sum("n")).first()
    held = docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1)))
    groups = -(-max(1, queries.count()) // group_queries)
    weighted = asked.join(held, "term").groupBy("query", "item_id").agg(F.collect_list(F.struct("term", "times", weight.alias("weight"))).alias("t"))
    weighted = cut_lineage(
        weighted.select("query", "item_id", F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), F.col("t.term").alias("terms"), F.col("t.times").alias("times"), F.col("t.weight").alias("weights"))
    )

    shards = -(-max(1, count) // shard_docs)
    sharded = docs.where("id IS NOT NULL AND size(terms) > 0").select(
        F.pmod(F.xxhash64("id", "terms"), F.lit(shards)).cast("int").alias("shard"), "id", (75 + F.expr(f"(25 * n * {count}) div {length or 1}")).alias("m"), "terms", "times"
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    kinds = f"query bigint, item_id {items.schema[item].dataType.simpleString()}, doc_id {documents.schema[id].dataType.simpleString()}, score bigint"
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")

    def found(first: int, last: int, least: DataFrame) -> DataFrame:
        to = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("shard")
        keys = ["shard", "group"]
        left = sharded.where(F.col("shard").between(first, last)).select("*", every)
        hits = left.groupBy(*keys).cogroup(least.select("*", to).groupBy(*keys)).applyInArrow(_search_task(k, block_docs), kinds)
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    start = weighted.withColumn("least", F.lit(1).cast("bigint"))
    if shards > 1:
        reached = found(0, (shards - 1) // FIRST_OF, start).where(F.col("rank") == k).select("query", F.col("score").alias("least"))
        start = cut_lineage(weighted.join(reached, "query", "left"))
    return found(0, shards - 1, start).select("item_id", "rank", "doc_id", "score")
