"""Message-queue topics (Kafka), batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["partition", "offset", "ts", "key", "value"]


def _shape(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string"),
        F.col("value").cast("string"),
    )


def read_topic(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Batch read of a topic from `starting` offsets as (partition, offset, ts, key, value)."""
    r = spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
    r = r.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return _shape(r.load())


def stream_topic(spark: SparkSession, bootstrap: str, topic: str, starting: str = "earliest", options: dict | None = None) -> DataFrame:
    """Streaming read of a topic; offsets are tracked in the query's checkpoint."""
    r = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("subscribe", topic)
    r = r.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return _shape(r.load())
