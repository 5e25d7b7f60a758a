"""Turn raw documents into a training mixture of encoded texts, stage by stage.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame,
which is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm import mixing, ngram_join, piece_encoding, quality, queries, secret_scan
from curio.session import new_work_dir


def with_length(docs: DataFrame) -> DataFrame:
    """Documents whose n_chars fits their changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failed lines, and documents that the quality rules reject."""
    return with_length(quality.keep_good(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return with_length(secret_scan.mask_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or sample documents so that sources have their target weights."""
    return mixing.mix(queries.with_quality(docs, spark, folder), **queries.MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text."""
    return piece_encoding.encode(docs, queries.tokenizer_file(queries.PIECE_MODEL))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mixture", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = queries.documents(spark, folder)
    for _, stage in STAGES:
        written = new_work_dir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
