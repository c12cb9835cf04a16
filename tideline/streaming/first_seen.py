"""First launches found with a compact memory of the devices seen, which lives on between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.launches import first_rows, startup_events
from tideline.operators.membership import FILTERS, remember, unseen
from tideline.operators.parsing import parse_access_log
from tideline.streaming.sinks import AppendLog, Snapshots


class FirstLaunches:
    """First launches per operating system and device below the folder `root`, added run by run.

    The filters are asked first, so only launches of devices not seen before are compared with
    each other. Runs come in the order of `seq`. A new device is missed at a rate of about 1%;
    none is reported twice.
    """

    def __init__(self, root: str, expected: int = 10_000):
        root = root.rstrip("/")
        self.found, self.filters, self.expected = AppendLog(f"{root}/found"), Snapshots(f"{root}/filters"), expected

    def process(self, lines: DataFrame, run: int) -> None:
        """Find the first launches among new access lines; also serves as a stream's foreachBatch function."""
        spark = lines.sparkSession
        filters, _ = self.filters.before(spark, run)
        if filters is None:
            filters = spark.createDataFrame([], FILTERS)
        launches = startup_events(parse_access_log(lines))
        new = unseen(launches.withColumns({"grp": F.col("os"), "member": F.col("device")}), filters, self.expected)
        self.found.write(first_rows(new.drop("grp", "member"), ["os", "device"]), run)
        members = self.found.read_batch(spark, run).select(F.col("os").alias("grp"), F.col("device").alias("member"))
        self.filters.write(remember(members, filters, self.expected), None, run)

    def read(self, spark: SparkSession) -> DataFrame:
        """The first launches of all runs."""
        return self.found.read(spark)
