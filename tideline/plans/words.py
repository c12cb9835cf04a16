"""Word and message counting jobs over a topic of text messages (`word_feed`).

A topic record is identified by (partition, offset); rows repeating a record, as a
consumer replay produces, are one record. Null message values are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.tokens import (
    count_values,
    distinct_records,
    explode_tokens,
    keyed_reduce as _fold,
    non_blank_tokens,
    word_lines,
)
from tideline.operators.windows import count_in_time_windows
from tideline.sources.tables import read_table

WORD_COUNT_HASH = "word-count"

# Fixed routing of words to partitions (exact text); any other word goes to partition 0.
ROUTES = {"java": 1, "python": 2, "golang": 3, "PHP": 4, "c++": 5}
ROUTE_PARTITIONS = 6


def records(spark: SparkSession, data_dir: str, table: str = "word_feed") -> DataFrame:
    """Distinct topic records of a message table."""
    return distinct_records(read_table(spark, data_dir, table))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).where(F.col("value").isNotNull())


def comma_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma-separated token occurrence, blanks included."""
    return explode_tokens(messages(spark, data_dir).select("value"), "value", ",")


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated token of every distinct record, with its record id."""
    recs = messages(spark, data_dir).select("partition", "offset", "value")
    return explode_tokens(recs, "value", ",", with_pos=True)


def non_blank_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens that are not null, empty or white space only."""
    return non_blank_tokens(token_rows(spark, data_dir))


def _tokens(topic_records: DataFrame) -> DataFrame:
    return explode_tokens(distinct_records(topic_records).where("value is not null").select("value"), "value", ",")


def count_words(topic_records: DataFrame) -> DataFrame:
    """Non-blank comma tokens of topic records with their occurrence counts."""
    return count_values(non_blank_tokens(_tokens(topic_records)), "word")


def count_messages(topic_records: DataFrame) -> DataFrame:
    """Whole messages of topic records counted per exact value."""
    return count_values(distinct_records(topic_records).where("value is not null").select("value"), "value")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank comma tokens with their occurrence counts."""
    return count_words(read_table(spark, data_dir, "word_feed"))


def hash_sink_pair(spark: SparkSession, data_dir: str, hash_name: str = WORD_COUNT_HASH) -> DataFrame:
    """Comma-token counts without a blank filter as rows of one hash: (key, field, value)."""
    return word_hash(read_table(spark, data_dir, "word_feed"), hash_name)


def word_hash(topic_records: DataFrame, hash_name: str = WORD_COUNT_HASH) -> DataFrame:
    """Hash rows with the count of every comma token, blank ones included."""
    counts = count_values(_tokens(topic_records), "word")
    return counts.select(F.lit(hash_name).alias("key"), F.col("word").alias("field"), F.col("count").cast("string").alias("value"))


def keyed_reduce(spark: SparkSession, data_dir: str, combine=F.sum) -> DataFrame:
    """Tokens paired with 1 and folded per token with `combine` (default: addition)."""
    pairs = comma_tokens(spark, data_dir).withColumn("count", F.lit(1).cast("long"))
    return _fold(pairs, "word", "count", combine, "count")


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole messages counted per exact value."""
    return count_messages(read_table(spark, data_dir, "word_feed"))


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-separated tokens per 10-second processing-time window, blanks included."""
    toks = explode_tokens(messages(spark, data_dir).select("ts", "value"), "value", " ")
    return count_in_time_windows(toks, "ts", "10 seconds", None, ["word"])


def text_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts rendered as `(word,count)` text lines."""
    return word_lines(word_count(spark, data_dir))


def route_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank token occurrences placed physically in their routed partition of six."""
    toks = non_blank_tokens(comma_tokens(spark, data_dir))
    routes = F.create_map(*[x for k, v in ROUTES.items() for x in (F.lit(k), F.lit(v))])
    routed = toks.withColumn("partition", F.coalesce(F.try_element_at(routes, F.col("word")), F.lit(0)).cast("int"))
    return routed.repartitionById(ROUTE_PARTITIONS, F.col("partition")).select("word", "partition")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the distinct topic records and of the key-value rows, duplicates kept."""
    a = records(spark, data_dir).select("value")
    b = read_table(spark, data_dir, "kv_rows").select("value")
    return a.unionByName(b)


def kafka_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records from the earliest offset, one row per (partition, offset)."""
    return records(spark, data_dir).select("partition", "offset", "ts", "key", F.col("value").cast("string"))
