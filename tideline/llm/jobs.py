"""The corpus jobs: each reads its tables from a data folder and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.llm import embedding_dedup, mixing, packing, personal, quality, repeats, secret_scan, sharding, simhash, vectors
from tideline.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being poor or toxic, and whether it is rejected."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality.score(docs, labels).select("doc_id", "verdict.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weights 1, 2, 3 takes."""
    return mixing.mixture(read_table(spark, data_dir, "documents"), weights=(1.0, 2.0, 3.0), budget=1.0, most_epochs=3)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 2048 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document among eight shards of nearly equal bytes."""
    return sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards=8)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return vectors.nearest(read_table(spark, data_dir, "embeddings"), every=20, k=20)


def nearest_binary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the nearest binary codes, exactly, of every hundredth vector."""
    return vectors.nearest_codes(read_table(spark, data_dir, "embeddings"), every=100, k=20)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses, IP numbers, card and phone numbers in each document."""
    return personal.find_personal_data(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens, keys and other random strings in each document."""
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is covered by 400-byte strings that occur more than once."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"), width=400)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors each vector nearly equals, and the group they form."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"), threshold=0.95)
