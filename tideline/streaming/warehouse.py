"""The event table that analysts query: every valid app event once, with its place, divided by event day.

Each run adds the events of newly landed access lines. They are compared only with the stored
events of the days that they fall on, and written beside these, so other days are left alone.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.access_json import EVENT_FIELDS
from tideline.operators.parsing import classify_access_lines, rejected_lines, valid_events
from tideline.plans.behaviour import placed_events
from tideline.streaming.files import spread
from tideline.streaming.sinks import AppendLog, read_batches

log = logging.getLogger("tideline")


class EventWarehouse:
    """The stored events, rejected lines and counts of all runs below the folder `root`.

    `lookup` holds the replies for client addresses (`ip`, `country`, `province`, `city`, `isp`).
    """

    def __init__(self, root: str, lookup: DataFrame):
        root = root.rstrip("/")
        self.path, self.lookup = f"{root}/events", lookup
        self.rejected, self.counts = AppendLog(f"{root}/rejected"), AppendLog(f"{root}/counts")

    def _stored(self, spark: SparkSession) -> DataFrame | None:
        table = read_batches(spark, self.path)
        return None if table is None else table.withColumn("day", F.col("day").cast("date"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: add the batch's new events and log what became of its lines."""
        spark = batch.sparkSession
        lines = classify_access_lines(spread(batch)).persist()
        events = placed_events(valid_events(lines), self.lookup).persist()
        try:
            fresh, stored = events, self._stored(spark)
            if stored is not None:
                # A replayed batch must not meet its own rows.
                earlier = stored.where(F.col("batch_id") < batch_id)
                # Days of the years 1 to 9999: a few million at most.
                days = events.select(F.col("day").alias("touched")).distinct()
                same_days = earlier.join(F.broadcast(days), F.col("day").eqNullSafe(F.col("touched")), "left_semi")
                held = same_days.select(F.struct(*EVENT_FIELDS).alias("held"))
                fresh = events.join(held, F.struct(*[events[c] for c in EVENT_FIELDS]) == F.col("held"), "left_anti")
            # Ranges keep the files few, and let many tasks write a day that holds most of the events.
            out = fresh.withColumn("batch_id", F.lit(batch_id)).repartitionByRange("day", "seq")
            out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(self.path)
            self.rejected.write(rejected_lines(lines), batch_id)
            read, rejected = lines.count(), self._written(spark, self.rejected.path, batch_id)
            kept = self._written(spark, self.path, batch_id)
            row = {"read": read, "kept": kept, "repeated": read - rejected - kept, "rejected": rejected}
            self.counts.write(spark.createDataFrame([tuple(row.values())], "read long, kept long, repeated long, rejected long"), batch_id)
            log.info("%(read)d lines: %(kept)d events kept, %(repeated)d repeated, %(rejected)d lines rejected", row)
        finally:
            lines.unpersist()
            events.unpersist()

    def _written(self, spark: SparkSession, path: str, batch_id: int) -> int:
        table = read_batches(spark, path)
        return 0 if table is None else table.where(F.col("batch_id") == batch_id).count()

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored events; a filter on `day` reads only the folders of those days."""
        return self._stored(spark).select("seq", "pt", *EVENT_FIELDS, "day", "country", "province", "city", "isp")


def run_event_warehouse(lines: DataFrame, job: EventWarehouse, checkpoint: str, trigger: dict | None = None):
    """Add the access lines (`seq`, `pt`, `line`) that landed since the last run; a rerun adds nothing.

    Lines land in the order of `seq`, so that of equal events the earliest is the one kept.
    """
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
