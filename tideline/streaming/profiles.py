"""One up-to-date profile per device, kept in a stored table while access lines keep landing.

Each run adds what its new lines say to what is stored. The table holds one row per device and
user, not a list of users per device, so a device that very many users share is no larger row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.launches import STARTUP
from tideline.operators.parsing import parse_access_log
from tideline.streaming.sinks import AppendLog, Snapshots

FIELDS = ("device", "uid", "event", "os", "channel", "version")
PROFILE = (
    "device string, events long, launches long, users long, first_seen timestamp, last_seen timestamp, "
    "uid string, os string, channel string, version string"
)


def _add_up(parts: DataFrame) -> DataFrame:
    """Join partial rows of the same device and user."""
    return parts.groupBy("device", "uid").agg(
        F.sum("events").alias("events"),
        F.sum("launches").alias("launches"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("latest").alias("latest"),
        F.max("known").alias("known"),
    )


def _profiles(parts: DataFrame) -> DataFrame:
    """One row per device; `known` tells whether an earlier run had seen it."""
    whole = parts.groupBy("device").agg(
        F.sum("events").alias("events"),
        F.sum("launches").alias("launches"),
        F.count("uid").alias("users"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.struct("latest.seq", "uid", "latest.os", "latest.channel", "latest.version")).alias("latest"),
        F.max("known").alias("known"),
    )
    columns = ("device", "events", "launches", "users", "first_seen", "last_seen")
    return whole.select(*columns, *[F.col(f"latest.{c}").alias(c) for c in ("uid", "os", "channel", "version")], "known")


class DeviceProfiles:
    """Stored profiles below the folder `root`, brought up to date batch by batch."""

    def __init__(self, root: str):
        self.state = Snapshots(f"{root.rstrip('/')}/profiles")
        self.new = AppendLog(f"{root.rstrip('/')}/new-devices")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: add the batch's lines, and log the devices seen for the first time."""
        events = parse_access_log(batch, fields=FIELDS).where("device is not null")
        latest = F.struct("seq", "os", "channel", "version")
        launched = F.when(F.col("event") == STARTUP, 1).otherwise(0).cast("long")
        one = F.lit(1).cast("long").alias("events")
        parts = events.select("device", "uid", one, launched.alias("launches"), F.col("pt").alias("first_seen"), F.col("pt").alias("last_seen"), latest.alias("latest"), F.lit(False).alias("known"))
        stored, _ = self.state.before(batch.sparkSession, batch_id)
        if stored is not None:
            parts = parts.unionByName(stored.withColumn("known", F.lit(True)))
        merged = _add_up(parts).persist()
        try:
            self.new.write(_profiles(merged).where("not known").drop("known"), batch_id)
            self.state.write(merged.drop("known"), None, batch_id)
        finally:
            merged.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The profiles as the last finished run left them."""
        stored, _ = self.state.before(spark, 1 << 62)
        return spark.createDataFrame([], PROFILE) if stored is None else _profiles(stored.withColumn("known", F.lit(True))).drop("known")

    def new_devices(self, spark: SparkSession) -> DataFrame:
        """Each device once, as the run that first saw it left it."""
        return self.new.read(spark, PROFILE)


def run_device_profiles(lines: DataFrame, job: DeviceProfiles, checkpoint: str, trigger: dict | None = None):
    """Add the access lines (`seq`, `pt`, `line`) that landed since the last run; a rerun finds none and changes nothing."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
