"""Language identification by nearest centroid.

A text is a vector of letter n-gram counts (hashed, TF-IDF weighted, length
one). Each language has several centroids, found by clustering its labelled
texts; a text gets the language of the centroid with the largest cosine.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.text_arrays import byte_table, slices, utf8

UNDETERMINED = "und"
# Labelled texts that one fit reads: in all, and of one language.
FIT_ROWS, FIT_ROWS_EACH = 2400, 600
CENTROIDS = 4
# Labelled texts of about the same length have cosines to their own language,
# learnt without them. A text is rejected below this part of a low quantile of
# those; the margin keeps the unusual texts that lie below the quantile.
REJECT_QUANTILE, REJECT_BELOW = 0.01, 0.65

_DIMENSIONS = 1 << 12
_CLASSES = _DIMENSIONS.bit_length() + 1
_LETTERS = byte_table(bytes([*range(0x61), *range(0x7B, 0x80)]))
_SIZES = (2, 3, 4)
# Texts whose counts are held at once.
_ROWS = 512
# Labelled texts are also cut to these numbers of characters, so that limits
# for short texts don't depend on how many short ones are labelled.
_PIECES = (8, 16, 32, 64, 128, 256, 512, 1024)
_FOLDS = 5


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed n-grams for each text (texts by dimensions). All that
    is no letter counts as one space between words."""
    inside = _LETTERS[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    at = np.concatenate([[0], np.cumsum(kept)])[offsets]
    letters = np.where(inside, data, 32)[kept].astype(np.uint32)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    counts = np.zeros((len(offsets) - 1) * _DIMENSIONS, np.int64)
    for size in _SIZES:
        if len(letters) < size:
            continue
        value = np.full(len(letters) - size + 1, size, np.uint32)
        for i in range(size):
            value = value * np.uint32(0x01000193) + letters[i : len(letters) - size + 1 + i]
        value = (value * np.uint32(0x9E3779B1)) >> np.uint32(20)
        whole = doc[: len(value)] == doc[size - 1 :]
        counts += np.bincount(doc[: len(value)][whole] * _DIMENSIONS + value[whole], minlength=len(counts))
    return counts.reshape(-1, _DIMENSIONS)


def _all_counts(column: pa.Array) -> np.ndarray:
    data, offsets = utf8(column)
    parts = [ngram_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]).astype(np.int32) for a, b in slices(offsets, most_rows=_ROWS)]
    return np.concatenate(parts)


def _length(counts: np.ndarray) -> np.ndarray:
    """Length class of each text: doublings of its different n-grams. Repeats
    add nothing, as they hardly change the direction of a vector."""
    return np.frexp((counts > 0).sum(1))[1]


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, starting from the mean
    and then from whatever lies farthest from all centroids so far."""
    centres = [int(np.argmax(rows @ rows.mean(0)))]
    while len(centres) < min(k, len(rows)):
        centres.append(int(np.argmin((rows @ rows[centres].T).max(1))))
    means = rows[centres]
    for _ in range(10):
        own = np.argmax(rows @ means.T, 1)
        means = _unit(np.stack([rows[own == i].sum(0) if (own == i).any() else means[i] for i in range(len(means))]))
    return means


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    # The smallest cosine accepted, by language and length class.
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts, dtype=np.float32) * self.weights)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the language's index, the cosine, and whether that is
        enough for a text of its length."""
        cosines = self.vectors(counts) @ self.centroids.T
        best = np.argmax(cosines, 1)
        own, cosine = self.owner[best], np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return own, cosine, (cosine > 0) & (cosine >= self.least[own, _length(counts)])


def _least(model: LanguageModel, texts: pa.Array, counts: np.ndarray, centroids: int) -> np.ndarray:
    """The smallest cosine accepted for each length class of one language. A
    single text says nothing about others, so then there is no limit."""
    vectors, fold = model.vectors(counts), np.arange(len(texts)) % _FOLDS
    lengths, cosines = [], []
    for i in range(min(_FOLDS, len(texts)) if len(texts) > 1 else 0):
        held = fold == i
        means = _cluster(vectors[~held], centroids)
        lengths.append(_length(counts[held]))
        cosines.append((vectors[held] @ means.T).max(1))
        for size in _PIECES:
            piece = _all_counts(pc.utf8_slice_codeunits(texts.filter(pa.array(held)), 0, size))
            lengths.append(_length(piece))
            cosines.append((model.vectors(piece) @ means.T).max(1))
    least = np.zeros(_CLASSES)
    if lengths:
        length, cosine = np.concatenate(lengths), np.concatenate(cosines)
        for i in range(1, _CLASSES):
            same = cosine[length == i]
            least[i] = REJECT_BELOW * np.quantile(same, REJECT_QUANTILE) if len(same) else least[i - 1]
    return least


def fit(labelled: DataFrame, *, text: str = "text", lang: str = "lang", rows: int = FIT_ROWS, rows_each: int = FIT_ROWS_EACH, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from labelled texts; rows without text, letters or label are left out.

    Reads all labels and at most ``rows`` different texts (``rows_each`` of a
    language), chosen by the hash of the text, the same ones on every run.
    Copies of a text count once. Without a labelled text the model knows no
    language and accepts none.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.lower(text).alias("text"), F.xxhash64(text).alias("h"))
    # Only hashes are sorted; the texts chosen are few enough to broadcast.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    chosen = usable.select("lang", "h").distinct().withColumn("n", place).where(F.col("n") <= rows_each).orderBy("n", "h", "lang").limit(rows).select("lang", "h")
    sample = usable.join(F.broadcast(chosen), ["lang", "h"], "left_semi").groupBy("lang", "h").agg(F.min("text").alias("text")).orderBy("h", "lang").select("lang", "text").toArrow()
    if not len(sample):
        return LanguageModel([], np.zeros(_DIMENSIONS, np.float32), np.zeros((0, _DIMENSIONS), np.float32), np.zeros(0, int), np.zeros((0, _CLASSES)))
    names = np.array(sample.column("lang").to_pylist(), object)
    texts = sample.column("text").combine_chunks()
    counts = _all_counts(texts)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    languages = sorted(set(names))
    model = LanguageModel(languages, weights, np.zeros((0, _DIMENSIONS), np.float32), np.zeros(0, int), np.zeros((0, _CLASSES)))
    vectors = model.vectors(counts)
    parts = [_cluster(vectors[names == name], centroids) for name in languages]
    model.centroids, model.owner = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    model.least = np.stack([_least(model, texts.filter(pa.array(names == name)), counts[names == name], centroids) for name in languages])
    return model


def language(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` (the cosine, 0 to 1) and ``accepted`` of a text.

    A text that is null or has no letter is ``und`` with score 0 and is not
    accepted, nor is one that lies much farther from every centroid of
    its nearest language than labelled texts of its length do.
    """

    @F.arrow_udf(returnType="struct<lang: string, score: double, accepted: boolean>")
    def predict(column: pa.Array) -> pa.Array:
        data, offsets = utf8(column)
        own, cosine, accepted = [], [], []
        for a, b in slices(offsets, most_rows=_ROWS):
            o, c, enough = model.nearest(ngram_counts(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            own.append(o)
            cosine.append(c)
            accepted.append(enough)
        own, cosine, accepted = np.concatenate([*own, np.zeros(0, int)]), np.concatenate([*cosine, np.zeros(0)]), np.concatenate([*accepted, np.zeros(0, bool)])
        names = pa.array(model.languages, pa.string()).take(pa.array(own))
        return pa.StructArray.from_arrays([names, pa.array(cosine.astype(float)), pa.array(accepted)], ["lang", "score", "accepted"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), predict(F.lower(text))).otherwise(unknown)
