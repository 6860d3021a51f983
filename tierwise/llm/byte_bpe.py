"""Byte-level BPE over a corpus, encoding each distinct word once.

Texts are split into words. Each block of documents keeps, in place of its
texts, the numbers of its words, and sends its distinct words into one shuffle
by word, packed by the hash of the word. There every word of the corpus is
encoded once; its ids go back to the blocks that hold it, which put them
together by position.
"""

from __future__ import annotations

import base64
import heapq
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text that one block of documents holds; a longer text is a block alone.
BLOCK_CHARS = 16_000_000
# Groups that words are packed into by hash.
WORD_GROUPS = 1024
# Encoded words that a task remembers; one forgotten is encoded again.
KNOWN_WORDS = 500_000

_SPACE = r"\t-\r\x20\x85\xa0  -     　"
SPLIT = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on the driver's disk: one line for each
    token, with its bytes in base64 and its id. Tasks get it with their code."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the neighbours of lowest rank, leftmost first, until none fit."""
    if word in ranks:
        return [ranks[word]]
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    queue = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := word[i : i + 2]) in ranks]
    heapq.heapify(queue)
    while queue:
        _, left, pair = heapq.heappop(queue)
        right = after[left]
        if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != pair:
            continue
        parts[left], parts[right] = pair, None
        after[left] = after[right]
        if after[left] < len(parts):
            before[after[left]] = left
        for i in (before[left], left):
            if i >= 0 and after[i] < len(parts) and (pair := parts[i] + parts[after[i]]) in ranks:
                heapq.heappush(queue, (ranks[pair], i, pair))
    return [ranks[part] for part in parts if part is not None]


def _gather(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The stretches ``which`` of ``values`` one after another."""
    sizes = bounds[which + 1] - bounds[which]
    ends = np.cumsum(sizes)
    return values[np.repeat(bounds[which] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed: all first bytes, all second ones and so on."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class _Blocks:
    """Task code that turns documents into blocks: rows with the word numbers
    of a document, and rows with the block's distinct words of one group."""

    def __init__(self, schema: T.StructType, split: str, block_chars: int):
        self.schema, self.split, self.block_chars = to_arrow_schema(schema), split, block_chars

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(self.split).findall
        task, count = TaskContext.get().partitionId() << 32, 0
        keys, numbers, size, index = [], [], 0, {}
        for batch in batches:
            own, begin = batch.select(batch.schema.names[:-1]), 0
            for i, text in enumerate(batch.column(batch.num_columns - 1), 1):
                text = text.as_py() or ""
                words = find(text)
                numbers.append(np.fromiter((index.setdefault(w, len(index)) for w in words), np.int32, len(words)))
                size += len(text)
                if size >= self.block_chars:
                    yield from self.block(task + count, [*keys, own.slice(begin, i - begin)], numbers, index)
                    keys, numbers, size, index, count, begin = [], [], 0, {}, count + 1, i
            keys.append(own.slice(begin))
        if numbers:
            yield from self.block(task + count, keys, numbers, index)

    def block(self, number: int, keys: list[pa.RecordBatch], numbers: list[np.ndarray], index: dict[str, int]) -> Iterator[pa.RecordBatch]:
        # Frequent words get small numbers; equally frequent ones of a group
        # get numbers in a row. Both make the packed numbers small.
        counts = np.zeros(len(index), np.int64)
        for n in numbers:
            np.add.at(counts, n, 1)
        words = [w.encode() for w in index]
        group = np.fromiter((zlib.crc32(w) % WORD_GROUPS for w in words), np.int32, len(words))
        place = np.empty(len(index), np.int32)
        by_word = np.array(sorted(range(len(words)), key=words.__getitem__), np.int32)
        place[by_word[np.lexsort((group[by_word], -counts[by_word]))]] = np.arange(len(index), dtype=np.int32)
        table = pa.Table.from_batches(keys)
        rows = {name: table.column(i).combine_chunks() for i, name in enumerate(self.schema.names[1:-4])}
        yield self.rows(len(numbers), number, rows | {"numbers": pa.array([_pack(place[n]) for n in numbers], pa.binary())})
        order = np.lexsort((place, group))
        parts = [p for p in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(p)]
        texts = [[words[i] for i in part] for part in parts]
        columns = {
            "word_group": pa.array([group[p[0]] for p in parts], pa.int32()),
            "slots": pa.array([_pack(np.diff(place[p], prepend=0)) for p in parts], pa.binary()),
            "sizes": pa.array([_pack(np.array([len(w) for w in t])) for t in texts], pa.binary()),
            "words": pa.array([zlib.compress(b"".join(t)) for t in texts], pa.binary()),
        }
        yield self.rows(len(parts), number, columns)

    def rows(self, n: int, number: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(n, number))
        columns["numbers"] = columns.get("numbers", columns.get("slots"))
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in self.schema], schema=self.schema)


def encode(documents: DataFrame, ranks: dict[bytes, int], *, keys: Sequence[str] = ("doc_id",), text: str = "text", split: str = SPLIT, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``keys`` of every row of ``documents`` and ``ids``, its tokens.

    The ids are those that the vocabulary gives to each match of ``split``,
    special tokens aside. A null or empty text has no tokens. Repeated rows
    and null keys are kept; columns other than ``keys`` and ``text`` are not
    read, so their names can't clash.
    """
    fields = [T.StructField(f"key_{i}", documents.schema[k].dataType) for i, k in enumerate(keys)]
    # In rows with words, ``numbers`` are the steps between their numbers.
    packed = [T.StructField(n, T.BinaryType()) for n in ("numbers", "sizes", "words")]
    schema = T.StructType([T.StructField("block", T.LongType()), *fields, packed[0], T.StructField("word_group", T.IntegerType()), *packed[1:]])
    # Both branches below read the same shuffle. They pick their rows in task
    # code, as a filter would move below the shuffle and make two of it.
    blocks = (
        documents.select(*[F.col(k).alias(f.name) for k, f in zip(keys, fields, strict=True)], F.col(text).alias("text"))
        .mapInArrow(_Blocks(schema, split, block_chars), schema)
        .repartition("block")
    )

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (b.filter(b.column("words").is_valid()).select(["block", "word_group", "numbers", "sizes", "words"]) for b in batches)

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, known = None, {}
        for batch in batches:
            sizes, ids = [], []
            for of, lengths, words in zip(*[batch.column(n).to_pylist() for n in ("word_group", "sizes", "words")], strict=True):
                if of != group or len(known) > KNOWN_WORDS:
                    group, known = of, {}
                at, data, found = np.concatenate([[0], np.cumsum(_unpack(lengths))]).tolist(), zlib.decompress(words), []
                for a, b in zip(at, at[1:], strict=False):
                    word = data[a:b]
                    if word not in known:
                        known[word] = encode_word(word, ranks)
                    found.append(known[word])
                sizes.append(_pack(np.array([len(f) for f in found])))
                ids.append(_pack(np.array([i for f in found for i in f])))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("numbers"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], ["block", "slots", "sizes", "ids"])

    result = T.StructType([*fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    names, kind = [f.name for f in fields], to_arrow_schema(result)

    def assemble(rows: pa.Table, words: pa.Table) -> pa.Table:
        rows = rows.filter(rows.column("words").is_null())
        slots = np.concatenate([np.zeros(0, np.int64), *[np.cumsum(_unpack(s)) for s in words.column("slots").to_pylist()]])
        sizes, values = (np.concatenate([np.zeros(0, np.int64), *map(_unpack, words.column(n).to_pylist())]) for n in ("sizes", "ids"))
        # Words in the order of their numbers.
        order = np.argsort(slots)
        values = _gather(values.astype(np.int32), np.concatenate([[0], np.cumsum(sizes)]), order)
        bounds = np.concatenate([[0], np.cumsum(sizes[order])])
        ids = [_gather(values, bounds, _unpack(n)) for n in rows.column("numbers").to_pylist()]
        at = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32()))
        return pa.Table.from_arrays([*[rows.column(n) for n in names], lists.cast(kind.field("ids").type)], schema=kind)

    encoded = (
        blocks.mapInArrow(words_of, "block bigint, word_group int, numbers binary, sizes binary, words binary")
        .repartition("word_group")
        .sortWithinPartitions("word_group")
        .mapInArrow(encode_words, "block bigint, slots binary, sizes binary, ids binary")
    )
    out = blocks.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(assemble, result)
    return out.select(*[F.col(f.name).alias(k) for k, f in zip(keys, fields, strict=True)], "ids")


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a column of token ids; null stays null. An id outside the
    vocabulary is an error."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)])
    values = np.frombuffer(b"".join(tokens), np.uint8)

    @F.arrow_udf(returnType="binary")
    def read(column: pa.Array) -> pa.Array:
        return pa.array([None if not row.is_valid else _gather(values, bounds, row.values.to_numpy().astype(np.int64)).tobytes() for row in column], pa.binary())

    return read(ids)
