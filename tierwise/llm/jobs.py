"""The operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierwise.llm import byte_bpe, decontamination, html_text, language_id, line_dedup, ngram_join, personal_data as pii, ranked_search, secret_scan, substring_dedup, topk_search, whitening

RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated runs of lines."""
    cleaned = line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_lines", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    return cleaned.select("doc_id", removed.alias("n_removed"), "removed_lines", "text")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a checksum of what the rules
    find, and all spans as ``kind:start:end``."""
    model = secret_scan.train(secret_scan.example_findings())
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.scan(F.col("text"), model).alias("f"))

    def count(kind: str):
        return F.size(F.filter("f", lambda s: s["kind"] == kind)).cast("bigint")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("f", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        joined(F.col("f")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return topk_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from four fifths of the documents;
    ``held_out`` marks the others."""
    documents = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language(F.col("text"), model).alias("r"))
    return found.select("doc_id", "held_out", F.col("r.lang").alias("lang_pred"), "r.score", "r.accepted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page and its length."""
    texts = _table(spark, folder, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in repeated strings of 200 bytes, and a
    checksum of the rest."""
    found = substring_dedup.remove_repeated_strings(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it has."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), into="m")
    return found.select(
        "doc_id",
        "m.n_words",
        "m.n_hit",
        F.size("m.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("m.items", ","), 256).alias("items_sha256"),
        "m.contaminated",
    )


@F.arrow_udf(returnType=T.StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(row.values.to_numpy().astype("<u4").tobytes()).hexdigest() if len(row) else hashlib.sha256().hexdigest() for row in ids], pa.string())


def rank_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of each document: their number, a checksum of the ids, and one
    of the text they decode to."""
    ranks = byte_bpe.read_ranks(ranks_path or rank_file())
    tokens = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _ids_sha256("ids").alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


WHITENED_COMPONENTS = 32


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row for each,
    with the share of variance that the component explains.

    Entries are counted in steps of 1/64. ``deviation`` is the squared distance
    of a vector from the mean, times the squared number of vectors, in whole
    numbers (null beyond 64 bits)."""
    kept = _table(spark, folder, "embeddings").where(whitening.usable("embedding"))
    steps = kept.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    model = whitening.fit(steps, "x")
    error = whitening.identity_error(steps, model, "x", WHITENED_COMPONENTS)
    apart = F.zip_with("x", F.array(*map(F.lit, model.sums)).cast("array<bigint>"), lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances[:WHITENED_COMPONENTS]]).cast("array<double>")
    # Worked out before the components become rows, so once for each vector.
    each = steps.select("vec_id", deviation.alias("deviation"), whitening.whiten("x", model, WHITENED_COMPONENTS).alias("w"))
    rows = each.select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that rank highest for each benchmark item."""
    return ranked_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a checksum of what the
    rules find, and all spans as ``kind:start:end``."""
    model = pii.fit(pii.example_findings(spark))
    found = pii.find(_table(spark, folder, "documents"), model)
    kinds = F.array(*map(F.lit, pii.KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(pii.RULES)]
    ruled = F.filter("spans", lambda s: s["kind"] < len(pii.RULES))
    return found.select("doc_id", *counts, F.sha2(joined(ruled), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
