"""From raw documents to tokens for training, in five stages.

Each stage takes all documents that the one before it kept, with the columns
of the documents table, and returns those it keeps itself. Stages are written
as Parquet in the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import byte_bpe, language_id, line_dedup, ngram_join
from tierwise.llm.decontamination import decontaminate
from tierwise.llm.jobs import rank_file
from tierwise.session import work_dir

# Smaller blocks than the default: the texts are decoded in the same tasks.
TOKEN_BLOCK_CHARS = 6_000_000


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    model = language_id.fit(docs)
    return docs.withColumn("__language", language_id.language(F.col("text"), model)).where("__language.accepted").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is
    left go."""
    cleaned = line_dedup.remove_repeated_lines(docs, into="__removed")
    cleaned = cleaned.where("text != '' OR size(__removed) = 0")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id."""
    return ngram_join.keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no or hardly any benchmark text."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    ranks = byte_bpe.read_ranks(rank_file())
    encoded = byte_bpe.encode(docs, ranks, block_chars=TOKEN_BLOCK_CHARS)
    # Shuffled in between, so that no task holds one Python process that puts
    # ids together and another that decodes them.
    return encoded.repartition("ids").withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks).cast("string"))


STAGES = [
    ("known languages", known_languages),
    ("repeated lines", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark text", without_benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
