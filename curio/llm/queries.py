"""Corpus jobs over the landed tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curio.llm import fingerprints, license_scan, mixing, ngram_join, packing, passages, piece_encoding, quality, secret_scan, token_files
from curio.session import full_address, new_work_dir

#: Tokenizers of the token stores and of the piece encoding, in the folder that TOKENIZER_DIR names.
STORE_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"
#: Tokenizer of packed sequences.
SEQUENCE_TOKENIZER = "byte_bpe_50k.json"

#: Weights of the sources in turn, tokens wanted as a share of all tokens, and the most passes over a source.
MIX = {"weights": (5.0, 2.0, 1.0), "share": 1.5, "most": 2.0}


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has credentials, by their form or their entropy."""
    return secret_scan.secret_report(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return ngram_join.join_similar(documents(spark, folder))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every line or paragraph that is a known licence text or notice."""
    return license_scan.find_licenses(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses with the passages that an earlier document has."""
    return passages.passage_report(documents(spark, folder))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's best pieces, and whether decoding them gives its text back."""
    model = tokenizer_file(PIECE_MODEL)
    decoded = piece_encoding.decode(piece_encoding.encode(documents(spark, folder).select("doc_id", "text"), model), model)
    restored = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", restored.alias("restored"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    return quality.quality_report(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture by source weight takes."""
    # Counted before the labels join, so that no text is shuffled.
    counted = documents(spark, folder).select("doc_id", "source", mixing.word_count().alias("n_words"))
    return mixing.mixture_report(with_quality(counted, spark, folder), **MIX, size=F.col("n_words"))


def with_quality(docs: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the sampling weight that their quality label gives them."""
    return mixing.add_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new store and return what the store gives back for each key."""
    docs = documents(spark, folder)
    store = full_address(spark, new_work_dir(spark, "token-store"))
    token_files.write_store(docs, store, tokenizer_file(STORE_TOKENIZER), end_id=1)
    return token_files.stored_documents(docs.select(docs.doc_id.alias("key")), store)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, that of an edited form, and how alike they are."""
    return fingerprints.fingerprint_report(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of equal length."""
    return packing.pack(documents(spark, folder), tokenizer_file(SEQUENCE_TOKENIZER), end_id=1)
