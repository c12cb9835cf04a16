"""Running count, total and averages of keyed readings on a stream, emitted with every reading.

Readings arrive in the order of `seq`. What is known of each key is kept between micro-batches as
one row, which takes part in the next batch as if it were a reading that stands for all earlier
ones. So a key with most of the readings is spread over tasks as in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.running import round_half_up_ratio
from tideline.operators.scan import prefix_aggregates
from tideline.streaming.sinks import AppendLog, Snapshots

VALUES = "seq long, key long, n long, total long, avg double, avg_rounded double, pair_avg long"


class RunningValues:
    """The micro-batch logic and state of the running values below the folder `root`."""

    def __init__(self, root: str, **scan_opts):
        self.values = AppendLog(f"{root.rstrip('/')}/values")
        self.state = Snapshots(f"{root.rstrip('/')}/state")
        self.scan_opts = scan_opts

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: write the values of each reading, then the state of each key."""
        state, _ = self.state.before(batch.sparkSession, batch_id)
        rows = batch.where("v is not null").select("key", "seq", "v", F.lit(1).cast("long").alias("n"), F.col("v").alias("total"), F.lit(True).alias("new"))
        if state is not None:
            rows = rows.unionByName(state.withColumn("new", F.lit(False)))
        rows = rows.persist()
        try:
            earlier = {"n_before": ("sum", F.col("n")), "total_before": ("sum", F.col("total")), "last": ("max", F.struct("seq", "v"))}
            seen = prefix_aggregates(rows, "seq", earlier, ["key"], inclusive=False, **self.scan_opts).where("new")
            n = F.coalesce("n_before", F.lit(0)) + 1
            seen = seen.select("seq", "key", "v", n.alias("n"), (F.coalesce("total_before", F.lit(0)) + F.col("v")).alias("total"), "last")
            pair = F.when(F.col("n") % 2 == 0, F.expr("(v + last.v) div 2"))
            values = seen.select(
                "seq", "key", "n", "total", (F.col("total") / F.col("n")).alias("avg"), round_half_up_ratio(F.col("total"), F.col("n")).alias("avg_rounded"), pair.alias("pair_avg")
            )
            self.values.write(values, batch_id)
            latest = F.max(F.struct("seq", "v")).alias("last")
            kept = rows.groupBy("key").agg(latest, F.sum("n").alias("n"), F.sum("total").alias("total"))
            self.state.write(kept.select("key", "last.seq", "last.v", "n", "total"), None, batch_id)
        finally:
            rows.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """All values emitted so far, one row per reading that has a value."""
        return self.values.read(spark, VALUES)


def run_running_values(readings: DataFrame, job: RunningValues, checkpoint: str, trigger: dict | None = None):
    """Start `job` over a stream of `seq`, `key`, `v`; started again, it goes on after the last finished batch."""
    writer = readings.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
