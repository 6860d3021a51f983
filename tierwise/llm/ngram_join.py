"""Documents linked by the Jaccard similarity of their word n-grams.

Min-hash bands gather documents that may be linked into blocks. In a block,
inverted lists from n-grams to documents answer one T-occurrence search for
each document: its short lists are merged, its long ones only probed for the
candidates from the short ones, and documents with the required overlap are
linked. Documents already reached leave the lists, so a large group of copies
costs one long search and many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import components
from tierwise.llm.text_arrays import byte_table, mix, slices, utf8, words
from tierwise.session import cut_lineage

WORDS = 5
# Percent of the n-grams of either document that both must share.
SIMILARITY = 80
# Two documents at just that similarity share no band with a chance of less
# than 1 in 10^9; at 85 percent it is less than 1 in 10^12.
BANDS, BAND_ROWS = 40, 4
# N-grams that one block of documents holds.
BLOCK_NGRAMS = 1_500_000

_INSIDE = byte_table(b" \t\n\v\f\r")
_RNG = np.random.Generator(np.random.PCG64(5))
_SEEDS = _RNG.integers(0, 1 << 32, (BANDS * BAND_ROWS, 2), dtype=np.uint32) | np.uint32(1)


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes. A text of fewer
    words has one: all its words."""
    _, _, hashes, first = words(data, offsets, _INSIDE)
    grams = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        grams = mix(grams + hashes[i : len(hashes) - n + 1 + i]) if len(grams) else grams
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            whole = np.array([b - a], np.uint64)
            for word in hashes[a:b]:
                whole = mix(whole * np.uint64(3) + word)
            out.append(whole[: b - a])
    return out


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash bands of some sets that aren't empty (sets by bands)."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    grams = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((BANDS, len(sets)), np.uint64)
    for i, (a, b) in enumerate(_SEEDS):
        value = grams * a
        value ^= value >> np.uint32(15)
        value *= b
        out[i % BANDS] = mix(out[i % BANDS] + np.minimum.reduceat(value, starts))
    return (out + np.arange(BANDS, dtype=np.uint64)[:, None]).T.view(np.int64)


def _set_id(grams: np.ndarray) -> int:
    return int(mix(np.bitwise_xor.reduce(mix(grams + np.uint64(1)), keepdims=True) + grams.sum(keepdims=True))[0].view(np.int64))


def _signature_task(n: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            for lo, hi in slices(offsets):
                sets = ngram_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], n)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                bands, ids = [None] * len(sets), [None] * len(sets)
                for i, row in zip(full.tolist(), _bands([sets[i] for i in full]) if len(full) else [], strict=True):
                    bands[i], ids[i] = row, _set_id(sets[i])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), batch.column("text_key").slice(lo, hi - lo), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "text_key", "n", "set", "bands"],
                )

    return sign


class InvertedLists:
    """From each n-gram of some documents to the documents that hold it."""

    def __init__(self, sets: list[np.ndarray], docs: np.ndarray):
        self.docs, self.count = docs, len(sets)
        self.sizes = np.array([len(sets[d]) for d in docs])
        grams, owner = np.concatenate([sets[d] for d in docs]), np.repeat(np.arange(len(docs)), self.sizes)
        order = np.argsort(grams, kind="stable")
        self.owner = owner[order]
        self.grams, self.begin = np.unique(grams[order], return_index=True)
        self.begin = np.append(self.begin, len(grams))
        # List and document as one sorted number, to probe many lists at once.
        self.keys = np.repeat(np.arange(len(self.grams)), np.diff(self.begin)) * len(docs) + self.owner

    def search(self, grams: np.ndarray, alive: np.ndarray, similarity: int) -> np.ndarray:
        """Documents still alive whose similarity with a set is enough."""
        least = -(-similarity * len(grams) // 100)
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        lists = at[self.grams[at] == grams]
        if len(lists) < least:
            return np.zeros(0, np.int64)
        # A partner is missing from so few lists that it is in a short one.
        lists = lists[np.argsort(self.begin[lists + 1] - self.begin[lists], kind="stable")]
        short, long = lists[: len(lists) - least + 1], lists[len(lists) - least + 1 :]
        merged = np.sort(np.concatenate([self.owner[self.begin[i] : self.begin[i + 1]] for i in short]), kind="stable")
        found, shared = np.unique(merged, return_counts=True)
        # Both sets are subsets of their union, which bounds their sizes.
        sizes = self.sizes[found]
        fits = alive[self.docs[found]] & (100 * np.minimum(sizes, len(grams)) >= similarity * np.maximum(sizes, len(grams)))
        out = []
        for doc, both in zip(found[fits].tolist(), shared[fits].tolist(), strict=True):
            if len(long):
                wanted = long * len(self.docs) + doc
                place = np.searchsorted(self.keys, wanted)
                both += int((self.keys[np.minimum(place, len(self.keys) - 1)] == wanted).sum())
            if 100 * both >= similarity * (len(grams) + self.sizes[doc] - both):
                out.append(self.docs[doc])
        return np.array(out, np.int64)


def linked_groups(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For each set the first set that it reaches by links."""
    root, alive = np.arange(len(sets)), np.ones(len(sets), bool)
    lists = InvertedLists(sets, root) if len(sets) else None
    left = len(sets)
    for first in range(len(sets)):
        if not alive[first]:
            continue
        alive[first], left, reached = False, left - 1, [first]
        while reached and left:
            found = lists.search(sets[reached.pop()], alive, similarity)
            alive[found], root[found], left = False, first, left - len(found)
            reached += found.tolist()
            if left and 2 * left <= len(lists.docs):
                lists = InvertedLists(sets, np.flatnonzero(alive))
    return root


def _block_task(n: int, similarity: int):
    def link(block: pa.Table) -> pa.Table:
        data, offsets = utf8(block.column("text"))
        sets: list[np.ndarray] = []
        for lo, hi in slices(offsets):
            sets += ngram_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], n)
        # Rows that only share their id with the document looked for go.
        own = np.array([_set_id(s) if len(s) else 0 for s in sets])
        nodes = block.column("set").to_numpy()
        kept = np.flatnonzero(own == nodes)
        roots = linked_groups([sets[i] for i in kept], similarity)
        return pa.table({"a": nodes[kept], "b": nodes[kept][roots]})

    return link


def near_duplicates(documents: DataFrame, *, id: str = "doc_id", text: str = "text", n: int = WORDS, similarity: int = SIMILARITY, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """For every row its ``id``, ``n_shingles`` (its distinct word n-grams)
    and ``component_id``, the smallest id that it reaches by links.

    A-Z count as lower case; white space parts words. Documents are linked if
    they share ``similarity`` percent of their n-grams. A text of fewer than n
    words has one n-gram; a text without words (or null) has none, is linked
    with nothing and is its own component. Rows without an id take part;
    their component is null if it has no id. Other columns are ignored.
    """
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # Rows without an id are found again by their text.
    rows = rows.withColumn("text_key", F.when(F.col("id").isNull(), F.xxhash64("text")))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, text_key bigint, n bigint, set bigint, bands array<bigint>"
    signed = cut_lineage(rows.mapInArrow(_signature_task(n), kind))
    # Equal sets are one node, held by the document with the smallest id.
    nodes = signed.where("set IS NOT NULL").groupBy("set").agg(F.min("id").alias("id"), F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    nodes = cut_lineage(nodes.withColumn("text_key", F.when(F.col("id").isNull(), F.col("text_key"))))
    shared = nodes.select("set", F.explode("bands").alias("band"))
    groups = shared.groupBy("band").agg(F.min("set").alias("b"), F.max("set").alias("last")).where("b != last").drop("last")
    candidates = components(shared.join(groups, "band").select(F.col("set").alias("a"), "b"))

    # Small groups of candidates share a block; large ones are cut into
    # parts, and each pair of parts is a block.
    sized = candidates.join(nodes.select(F.col("set").alias("node"), "id", "text_key", "n"), "node")
    parts = sized.groupBy("root").agg(F.ceil(F.sum("n") / block_ngrams).alias("parts"), F.sum("n").alias("size"))
    parts = cut_lineage(parts)
    blocks = int((parts.agg(F.sum("size")).first()[0] or 0) // block_ngrams + 1)
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    placed = sized.join(parts, "root").select("id", "text_key", F.col("node").alias("set"), "root", "parts", part.alias("part"), other.alias("other"))
    alone = F.col("parts") == 1
    placed = placed.select(
        "id", "text_key", "set", F.when(alone, F.pmod(F.xxhash64("root"), F.lit(blocks))).otherwise(F.col("root")).alias("group"), F.when(alone, -1).otherwise(F.least("part", "other")).alias("low"), F.greatest("part", "other").alias("high")
    )
    with_text = placed.join(rows, placed["id"].eqNullSafe(rows["id"]) & placed["text_key"].eqNullSafe(rows["text_key"])).select("set", "group", "low", "high", "text")
    links = with_text.groupBy("group", "low", "high").applyInArrow(_block_task(n, similarity), "a bigint, b bigint")
    linked = components(links)

    members = signed.select("id", "n", "set").join(linked.select(F.col("node").alias("set"), "root"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = members.where("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("component_id"))
    out = members.join(smallest, "root", "left")
    return out.select(F.col("id").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, *, id: str = "doc_id", text: str = "text", **limits) -> DataFrame:
    """``documents`` with one of each group of near-duplicates: that with the
    smallest id. Repeated rows count as one. Documents without words stay.
    ``limits`` are those of ``near_duplicates``."""
    groups = near_duplicates(documents, id=id, text=text, **limits)
    kept = groups.where(F.col(id).eqNullSafe(F.col("component_id"))).select(F.col(id).alias("__kept"))
    return documents.join(kept, F.col(id).eqNullSafe(F.col("__kept")), "left_semi").dropDuplicates([id, text])
