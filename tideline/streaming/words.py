"""Streaming word counts over a topic of text messages, with totals that survive a stop.

A topic may hand over records again after a consumer restarts, and late ones may arrive for the first
time long after their neighbours. So the offsets counted are remembered, as ranges without gaps:
a few rows for a topic of any length. A query stopped and started again on the same folders goes on
where the last finished batch ended: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.operators.scan import prefix_aggregates
from tideline.operators.tokens import count_values, explode_tokens, non_blank_tokens
from tideline.operators.windows import sessions
from tideline.streaming.sinks import KeyedUpdates, Snapshots

# How often the resumable count commits a micro-batch (and so its checkpoint).
RESUMABLE_TRIGGER = {"processingTime": "1 second"}
RANGES = "partition int, first long, last long"


def not_counted(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each of `records` once, unless its offset lies in one of the `ranges` of its partition."""
    once = records.dropDuplicates(["partition", "offset"])
    both = once.unionByName(ranges.select("partition", F.col("first").alias("offset"), F.struct("first", "last").alias("range")), allowMissingColumns=True)
    seen = prefix_aggregates(both, "offset", {"before": ("max", F.col("range"))}, ["partition"])
    return seen.where(F.col("range").isNull() & (F.col("before").isNull() | (F.col("before.last") < F.col("offset")))).select(*records.columns)


def with_offsets(ranges: DataFrame, records: DataFrame) -> DataFrame:
    """`ranges` extended by the offsets of `records`; neighbouring ranges become one."""
    points = records.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
    joined = sessions(ranges.unionByName(points), "first", 1, ["partition"], last_col="last")
    return joined.select("partition", F.col("session_start_t").alias("first"), F.col("session_last_t").alias("last"))


class TokenTotals:
    """Comma-token totals of topic records, kept in a keyed table with their state beside it."""

    def __init__(self, path: str, blank_filter: bool = True):
        path = path.rstrip("/")
        self.table, self.blank_filter = KeyedUpdates(path, ["word"]), blank_filter
        self.totals, self.counted = Snapshots(f"{path}-totals"), Snapshots(f"{path}-offsets")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: add the tokens of new records, and write the totals that changed."""
        spark = batch.sparkSession
        ranges, _ = self.counted.before(spark, batch_id)
        ranges = spark.createDataFrame([], RANGES) if ranges is None else ranges
        new = not_counted(batch.select("partition", "offset", "value"), ranges).persist()
        tokens = explode_tokens(new.where("value is not null").select("value"), "value", ",")
        counts = count_values(non_blank_tokens(tokens) if self.blank_filter else tokens, "word").withColumn("changed", F.lit(True))
        before, _ = self.totals.before(spark, batch_id)
        if before is not None:
            counts = counts.unionByName(before.withColumn("changed", F.lit(False)))
        totals = counts.groupBy("word").agg(F.sum("count").alias("count"), F.max("changed").alias("changed")).persist()
        try:
            self.table.write(totals.where("changed").drop("changed"), batch_id)
            self.totals.write(totals.drop("changed"), None, batch_id)
            self.counted.write(with_offsets(ranges, new), None, batch_id)
        finally:
            new.unpersist()
            totals.unpersist()


def run_token_totals(messages: DataFrame, table_path: str, checkpoint: str, blank_filter: bool = True, trigger: dict | None = None):
    """Start the running count of topic records (partition, offset, value); returns (query, table).

    The table holds the absolute totals of the words that each batch changed.
    """
    job = TokenTotals(table_path, blank_filter)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start(), job.table


def run_resumable_count(messages: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """The live comma-token count with no blank filter, committing every second.

    Stopping the returned query keeps its checkpoint; starting it again on the same
    `checkpoint` and `table_path` resumes where the last committed batch ended.
    """
    return run_token_totals(messages, table_path, checkpoint, blank_filter=False, trigger=trigger or RESUMABLE_TRIGGER)
