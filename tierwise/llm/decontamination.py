"""Benchmark decontamination with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton. The
words of a document run through it, which gives at each word the longest run
ending there that some item also holds. A run of ``window`` words (or a whole
shorter item) is a hit.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm.text_arrays import byte_table, slices, utf8, words

WINDOW = 13
# A document is contaminated from this percentage of hit words on.
COVERAGE = 5
# Words of items that one automaton holds; more items get further automata.
AUTOMATON_WORDS = 1_000_000

# Letters a-z, digits and everything beyond ASCII make words.
_INSIDE = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_FILTER_BITS = 22


class SuffixAutomaton:
    """Generalised suffix automaton over sequences of word hashes.

    ``marks[state]`` lists (length, item) of the windows whose word sequence
    ends in that state."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.next, self.link, self.length = [{}], [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.marks: dict[int, list[tuple[int, str | None]]] = {}
        for name, item in items:
            size = min(window, len(item))
            state = matched = 0
            for word in item:
                state, matched = self.step(state, matched, word)
                if matched >= size > 0:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    if (size, name) not in self.marks.setdefault(at, []):
                        self.marks[at].append((size, name))
        # The nearest state up the suffix links, itself included, with marks.
        self.marked = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = state if state in self.marks else self.marked[self.link[state]]

    def _add(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state != -1 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state != -1:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Read one word: the new state and the longest matching length."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        target = self.next[state].get(word)
        return (0, 0) if target is None else (target, matched + 1)

    def windows_at(self, state: int, matched: int) -> list[tuple[int, str | None]]:
        """All windows that end at a word where this state was reached."""
        found, state = [], self.marked[state]
        while state:
            found += [m for m in self.marks[state] if m[0] <= matched]
            state = self.marked[self.link[state]]
        return found


class Matcher:
    """Finds the windows of some benchmark items in columns of text."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        data, offsets = utf8(pa.array([text for _, text in items], pa.string()))
        _, _, hashes, first = words(data, offsets, _INSIDE)
        read = [(name, hashes[a:b].tolist()) for (name, _), a, b in zip(items, first, first[1:], strict=False) if a < b]
        self.automaton = SuffixAutomaton(read, window)
        sizes = {min(window, len(item)) for _, item in read}
        self.single = 1 in sizes
        # Windows of one word aside, as those need no neighbours.
        self.shortest = min(sizes - {1}, default=2)
        # Word pairs of the items, as bits: a run of words with an unknown
        # pair between them can't be inside one window.
        self.pairs = np.zeros(1 << _FILTER_BITS, bool)
        for _, item in read:
            part = np.array(item, np.uint64)
            self.pairs[self._pair(part[:-1], part[1:])] = True
            if min(window, len(item)) == 1:
                # A window of one word is in there as a pair with itself.
                self.pairs[self._pair(part, part)] = True

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return ((left * np.uint64(3) + right) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def runs(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Start and end of the runs of words that may hold a window."""
        if not len(hashes):
            return np.zeros((0, 2), np.int64)
        joined = np.zeros(len(hashes) + 1, bool)
        joined[1:-1] = self.pairs[self._pair(hashes[:-1], hashes[1:])]
        joined[first] = False
        cuts = np.flatnonzero(~joined)
        kept = np.diff(cuts) >= self.shortest
        if self.single:
            kept |= np.logical_or.reduceat(self.pairs[self._pair(hashes, hashes)], cuts[:-1])
        return np.stack([cuts[:-1], cuts[1:]], 1)[kept]

    def match(self, data: np.ndarray, offsets: np.ndarray) -> list[dict]:
        """For each text its number of words, its hit stretches of words and
        of bytes, and the items found."""
        starts, ends, hashes, first = words(data, offsets, _INSIDE)
        out = [{"n_words": int(n), "hits": [], "items": []} for n in np.diff(first)]
        found: dict[int, tuple[list, set]] = {}
        for lo, hi in self.runs(hashes, first).tolist():
            state = matched = 0
            for i, word in enumerate(hashes[lo:hi].tolist(), lo):
                state, matched = self.automaton.step(state, matched, word)
                if windows := self.automaton.windows_at(state, matched):
                    doc = int(np.searchsorted(first, i, "right")) - 1
                    hits, items = found.setdefault(doc, ([], set()))
                    begin = i + 1 - max(size for size, _ in windows)
                    items.update(name for _, name in windows)
                    while hits and hits[-1][0] >= begin:
                        hits.pop()
                    if hits and hits[-1][1] >= begin:
                        hits[-1][1] = i + 1
                    else:
                        hits.append([begin, i + 1])
        for doc, (hits, items) in found.items():
            out[doc]["items"] = sorted(items - {None})
            out[doc]["hits"] = [
                {"word": a - int(first[doc]), "n_words": b - a, "start": int(starts[a] - offsets[doc]), "end": int(ends[b - 1] - offsets[doc])} for a, b in hits
            ]
        return out


_MATCH = "struct<n_words: bigint, hits: array<struct<word: bigint, n_words: bigint, start: bigint, end: bigint>>, items: array<string>>"


def _match_column(matcher: Matcher) -> Callable[[Column], Column]:
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("hits", pa.list_(pa.struct([(n, pa.int64()) for n in ("word", "n_words", "start", "end")]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    @F.arrow_udf(returnType=_MATCH)
    def match(text: pa.Array) -> pa.Array:
        data, offsets = utf8(text)
        rows: list[dict] = []
        for lo, hi in slices(offsets):
            rows += matcher.match(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        return pa.array(rows, kind)

    return match


def _matchers(benchmark: DataFrame, item: str, text: str, window: int, automaton_words: int) -> list[Matcher]:
    """One matcher for each ``automaton_words`` words of items at most."""
    matchers, held, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string").alias("i"), F.col(text).alias("t")).where("t IS NOT NULL").distinct().toLocalIterator():
        n = len(row.t) // 2 + 1
        if held and size + n > automaton_words:
            matchers.append(Matcher(held, window))
            held, size = [], 0
        held.append((row.i, row.t))
        size += n
    return [*matchers, Matcher(held, window)]


@F.arrow_udf(returnType=T.StringType())
def _cut(text: pa.Array, hits: pa.Array) -> pa.Array:
    out = []
    for value, spans in zip(text.to_pylist(), hits.to_pylist(), strict=True):
        if value and spans:
            data, kept, at = value.encode(), [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append(data[at : span["start"]])
                at = max(at, span["end"])
            value = b"".join([*kept, data[at:]]).decode()
        out.append(value)
    return pa.array(out, pa.string())


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, coverage: int = COVERAGE, automaton_words: int = AUTOMATON_WORDS, into: str = "benchmark_match"
) -> DataFrame:
    """Every row of ``documents`` with a struct column ``into``:

    - ``n_words``: words of the whole text
    - ``hits``: stretches of hit words (``word``, ``n_words``; ``start`` and
      ``end`` in bytes), by start; with several automata they may overlap
    - ``n_hit``: words inside some hit
    - ``items``: ids of the items found, as strings in ascending order
    - ``contaminated``: some word is hit and the hit words reach ``coverage``

    A null or empty text has no words and no hits. Items without words are
    ignored; those without id count as hits but not in ``items``. Repeated rows each get the same result. A column of the
    input named like ``into`` is replaced; all others stay.
    """
    columns = [_match_column(m)(F.col(text)) for m in _matchers(benchmark, item, item_text, window, automaton_words)]
    names = [f"__match_{i}" for i in range(len(columns))]
    out = documents.withColumns(dict(zip(names, columns, strict=True)))
    hits = F.array_sort(F.flatten(F.array(*[F.col(f"{n}.hits") for n in names])))
    # Words covered by stretches sorted by start, each counted from where the
    # ones before it ended.
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to"))
    covered = F.aggregate(
        hits,
        start,
        lambda acc, h: F.struct(
            (acc["n"] + F.greatest(F.lit(0).cast("bigint"), h["word"] + h["n_words"] - F.greatest(acc["to"], h["word"]))).alias("n"),
            F.greatest(acc["to"], h["word"] + h["n_words"]).alias("to"),
        ),
        lambda acc: acc["n"],
    )
    n_words = F.col(f"{names[0]}.n_words")
    match = F.struct(
        n_words.alias("n_words"),
        hits.alias("hits"),
        covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in names])))).alias("items"),
        ((covered > 0) & (covered * 100 >= n_words * coverage)).alias("contaminated"),
    )
    return out.withColumn(into, match).drop(*names)


def decontaminate(documents: DataFrame, benchmark: DataFrame, *, cut: bool = False, text: str = "text", **limits) -> DataFrame:
    """``documents`` without benchmark text, with the columns they had.

    Contaminated documents go, or with ``cut`` stay without their hit
    stretches. All other documents stay as they are. ``limits`` are those of
    ``benchmark_matches``.
    """
    match = "__benchmark_match"
    found = benchmark_matches(documents, benchmark, text=text, into=match, **limits)
    if cut:
        hit = F.when(F.col(f"{match}.contaminated"), F.col(f"{match}.hits"))
        return found.withColumn(text, _cut(F.col(text), hit)).select(*documents.columns)
    return found.where(~F.col(f"{match}.contaminated")).select(*documents.columns)
