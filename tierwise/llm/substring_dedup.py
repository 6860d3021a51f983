"""Removal of every byte inside a string of 200 bytes that occurs twice.

Documents are cut into slices by content, so that equal strings lie in slices
with equal anchors. Slices that occur more than once are copies as a whole.
The other slices with a shared anchor are compared byte by byte: a task builds
the Burrows-Wheeler transform of its slices and extends intervals backwards,
level by level. That yields the common prefixes of neighbouring suffixes in
increasing order, and stops at the shortest length that counts; what has no
value by then is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.text_arrays import RollingHash, slices, utf8

LENGTH = 200
# An anchor has this many bytes; each string of LENGTH bytes holds one.
ANCHOR = 64
# Text that a task compares in one go.
BLOCK_BYTES = 2_000_000

_PLACE = np.uint64((1 << 24) - 1)


def cut_slices(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The slices of some texts: text number, first and last start of the
    strings that a slice holds and place of its anchor, hash of its anchor and
    of the whole slice.

    The anchor of a string is its stretch of ``anchor`` bytes with the
    smallest hash, so it depends on the string alone. Neighbouring strings
    with the same anchor make one slice. No string is in two slices."""
    empty = np.zeros(0, np.int64)
    if len(data) < length:
        return (empty,) * 6
    rolling = RollingHash(data)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found, step = [], (1 << 23)
    for lo in range(0, len(data) - length + 1, step):
        starts = np.arange(lo, min(lo + step, len(data) - length + 1))
        at = np.arange(lo, starts[-1] + length - anchor + 1)
        least = (rolling.of(at, at + anchor) & ~_PLACE) | (at - lo).astype(np.uint64)
        width, wanted = 1, length - anchor + 1
        while 2 * width <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(starts)], least[wanted - width : wanted - width + len(starts)])
        place = (least & _PLACE).astype(np.int64) + lo
        whole = np.flatnonzero(owner[starts] == owner[starts + length - 1])
        if len(whole):
            place, starts = place[whole], starts[whole]
            first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)]))
            last = np.append(first[1:], len(starts)) - 1
            found.append((starts[first], starts[last], place[first]))
    if not found:
        return (empty,) * 6
    first, last, place = (np.concatenate(x) for x in zip(*found, strict=True))
    text = owner[first]
    at = offsets[text]
    return text, first - at, last - at, place - at, rolling.of(place, place + anchor).view(np.int64), rolling.of(first, last + length).view(np.int64)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Where strings of ``length`` begin that also begin elsewhere. ``text``
    has codes from 1 and zeros as separators, one at either end."""
    n = len(text)
    # Suffix order by the first 7 codes, then by twice as many each round.
    rank, size = np.zeros(n, np.int64), 7
    for i in range(size):
        rank *= 257
        rank[: max(0, n - i)] += text[i:]
    while True:
        order = np.argsort(rank, kind="stable")
        ranked = rank[order]
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if size >= length:
            break
        following = np.zeros(n, np.int64)
        following[:-size] = rank[size:] + 1
        rank, size = rank * (n + 1) + following, 2 * size
    place = np.empty(n, np.int32)
    place[order] = np.arange(n, dtype=np.int32)
    # The transform: the code before each suffix, and where the suffix that
    # begins with it stands.
    before, back = text[order - 1], place[order - 1]
    start = place[0]

    # Suffixes with the same first code are the first intervals.
    low = np.flatnonzero(np.concatenate([[True], np.diff(text[order]) != 0]))
    high = np.append(low[1:], n)
    known = np.zeros(n + 1, bool)
    known[0] = known[high] = True
    parent = np.zeros(n, np.int32)
    for _ in range(1, length):
        if not len(low):
            break
        sizes = high - low
        ends = np.cumsum(sizes)
        rows = np.repeat(low - ends + sizes, sizes) + np.arange(ends[-1])
        parent[rows] = np.repeat(np.arange(len(low), dtype=np.int32), sizes)
        # Rows with the same code before them, from one interval, stand
        # together again: the interval of the string that is one code longer.
        to = np.sort(back[rows[rows != start]])
        rows = place[order[to] + 1]
        new = np.concatenate([[True], (parent[rows[1:]] != parent[rows[:-1]]) | (before[rows[1:]] != before[rows[:-1]])]) if len(to) else np.zeros(0, bool)
        low = to[new].astype(np.int64)
        high = to[np.append(np.flatnonzero(new)[1:], len(to)) - 1].astype(np.int64) + 1 if len(to) else low
        # An interval that ends at a known boundary has nothing new to tell.
        fresh = ~known[high]
        low, high = low[fresh], high[fresh]
        known[high] = True
    out = np.zeros(n, bool)
    out[order] = ~known[:-1] | ~known[1:]
    return out


def _compare(texts: list[bytes], places: list[int], length: int, anchor: int) -> Iterator[tuple[int, int, int]]:
    """Slices whose strings recur in another slice: number of the slice, and
    first and last start (within it) of each stretch of such strings."""
    sizes = np.array([len(t) for t in texts])
    data, at = np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
    rolling, half = RollingHash(data), (length - anchor + 1) // 2
    # A string reaches at least ``half`` beyond its anchor on one side. Slices
    # that share neither side with any other hold no repeated string.
    place, shared = np.array(places) + at[:-1], np.zeros(len(texts), bool)
    for a, b in ((place - half, place + anchor), (place, place + anchor + half)):
        inside = np.flatnonzero((a >= at[:-1]) & (b <= at[1:]))
        _, which, count = np.unique(rolling.of(a[inside], b[inside]), return_inverse=True, return_counts=True)
        shared[inside[count[which] > 1]] = True
    kept = np.flatnonzero(shared)
    if not len(kept):
        return
    text = np.zeros(int(sizes[kept].sum()) + len(kept) + 1, np.int64)
    begin = np.cumsum(np.concatenate([[1], sizes[kept][:-1] + 1]))
    for i, b in zip(kept.tolist(), begin.tolist(), strict=True):
        text[b : b + sizes[i]] = data[at[i] : at[i + 1]] + np.int64(1)
    found = repeated_starts(text, length)
    for i, b in zip(kept.tolist(), begin.tolist(), strict=True):
        own = np.flatnonzero(np.diff(np.concatenate([[0], found[b : b + sizes[i] - length + 1].view(np.int8), [0]])))
        for lo, hi in own.reshape(-1, 2).tolist():
            yield i, lo, hi - 1


def _slice_task(length: int, anchor: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            keys = batch.column("key").to_numpy()
            for lo, hi in slices(offsets):
                text, first, last, place, hashed, whole = cut_slices(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], length, anchor)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[lo:hi][text], first << 24 | (last - first) << 12 | (place - first), hashed, whole)], ["key", "place", "anchor", "slice"])

    return cut


_PIECE = "anchor bigint, key bigint, start bigint, end bigint, place int, text binary"
_PIECE_NAMES = ["anchor", "key", "start", "end", "place", "text"]


def _piece_task(length: int):
    """From a document and its shared slices: the stretches that are known to
    be repeated, and the text of the slices to compare."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, text, found in zip(batch.column("key").to_pylist(), batch.column("text"), batch.column("found"), strict=True):
                text, known = text.as_buffer(), []
                for s in sorted(found.as_py(), key=lambda s: s["place"]):
                    first, last = s["place"] >> 24, (s["place"] >> 24) + (s["place"] >> 12 & 4095) + length
                    if s["copied"]:
                        if known and known[-1][1] >= first:
                            known[-1][1] = last
                        else:
                            known.append([first, last])
                    if s["compared"]:
                        out.append((s["anchor"], key, first, last, s["place"] & 4095, text[first:last].to_pybytes()))
                out += [(key, key, a, b, None, None) for a, b in known]
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 4, pa.int32(), pa.binary()], strict=True)], _PIECE_NAMES)

    return pieces


def _compare_task(length: int, anchor: int, block_bytes: int):
    """Compares slices that arrive sorted by anchor, many anchors at a time.
    An anchor with more text than a block is compared in pairs of parts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spans(block: list[tuple]) -> pa.RecordBatch:
            parts, size = [[]], 0
            for piece in block:
                if size > block_bytes:
                    parts, size = [*parts, []], 0
                parts[-1].append(piece)
                size += len(piece[4])
            out = []
            for i in range(len(parts)):
                for j in range(i + 1, len(parts)) if len(parts) > 1 else [i]:
                    both = parts[i] + (parts[j] if j > i else [])
                    for k, lo, hi in _compare([p[4] for p in both], [p[3] for p in both], length, anchor):
                        out.append((both[k][1], both[k][2] + lo, both[k][2] + hi + length))
            return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.int64()) for i in range(3)], ["key", "start", "end"])

        block, group, size, last = [], [], 0, None
        for batch in batches:
            known = batch.filter(batch.column("text").is_null())
            yield known.select(["key", "start", "end"])
            rest = batch.filter(batch.column("text").is_valid())
            for piece in zip(*[rest.column(n).to_pylist() for n in ("anchor", "key", "start", "place", "text")], strict=True):
                if piece[0] != last:
                    # A slice alone with its anchor has nothing to compare.
                    if len(group) > 1:
                        added = sum(len(p[4]) for p in group)
                        if block and size + added > block_bytes:
                            yield spans(block)
                            block, size = [], 0
                        block, size = block + group, size + added
                    group, last = [], piece[0]
                group.append(piece)
        block += group
        if block:
            yield spans(block)

    return compare


_RESULT = "struct<n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary>"


def remove_repeated_strings(documents: DataFrame, *, id: str = "doc_id", text: str = "text", length: int = LENGTH, anchor: int = ANCHOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For every row its ``id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the stretches of bytes (``start``, ``end``) covered by
    strings of ``length`` bytes that begin at two or more places, in one
    document or in several; ``kept`` is the rest, which may part a character.
    All copies go, the first one too. A null text counts as empty. Repeated
    rows are copies of each other. Other columns are ignored.
    """
    rows = documents.select(F.col(id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    rows = rows.select("id", F.xxhash64("id", "text").alias("key"), "text")
    found = rows.select("key", "text").mapInArrow(_slice_task(length, anchor), "key bigint, place bigint, anchor bigint, slice bigint")
    by_anchor, by_slice = Window.partitionBy("anchor"), Window.partitionBy("anchor", "slice")
    shared = (
        found.withColumns({"least": F.min("slice").over(by_anchor), "most": F.max("slice").over(by_anchor)})
        .withColumns({"n": F.count("*").over(by_slice), "first": F.min(F.struct("key", "place")).over(by_slice)})
        .select("key", "place", "anchor", (F.col("n") > 1).alias("copied"), ((F.col("least") != F.col("most")) & (F.struct("key", "place") == F.col("first"))).alias("compared"))
        .where("copied OR compared")
        .groupBy("key")
        .agg(F.collect_list(F.struct("place", "anchor", "copied", "compared")).alias("found"))
    )
    # Both joins read the same shuffle of the texts.
    pieces = rows.join(shared.hint("merge"), "key").mapInArrow(_piece_task(length), _PIECE)
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare_task(length, anchor, block_bytes), "key bigint, start bigint, end bigint")
    spans = compared.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf(returnType=_RESULT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
        out = []
        for value, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            removed: list[dict] = []
            for s in sorted(found or [], key=lambda s: s["start"]):
                if removed and removed[-1]["end"] >= s["start"]:
                    removed[-1]["end"] = max(removed[-1]["end"], s["end"])
                else:
                    removed.append(dict(s))
            bounds = [0, *[x for r in removed for x in (r["start"], r["end"])], len(value)]
            out.append({"n_bytes": len(value), "removed": removed, "kept": b"".join(value[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True))})
        return pa.array(out, kind)

    done = rows.join(spans.hint("merge"), "key", "left").select("id", cut("text", "spans").alias("r"))
    return done.select(F.col("id").alias(id), "r.n_bytes", "r.removed", "r.kept")
