"""A stored table of app events, filled from landed access lines and parsed once.

Each landed file is read once, and its rows are committed exactly once by Spark's file sink:
a run reads only what landed since the last one, and a rerun adds nothing. Lines that are no
valid event are kept beside the events, with their place and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.access_json import EVENT_FIELDS, VALID_COL, event_col
from tideline.operators.parsing import classify_access_lines
from tideline.streaming.files import read_landed

LINE_SCHEMA = "seq bigint, pt timestamp, line string"


def add_landed_lines(spark: SparkSession, location: str, store: str) -> dict[str, int]:
    """Parse the files that landed in `location` since the last run into the folder `store`.

    Returns how many lines were read, kept and rejected.
    """
    valid = F.col(VALID_COL)
    parsed = classify_access_lines(read_landed(spark, location, LINE_SCHEMA)).select(
        "seq",
        "pt",
        *[F.col(event_col(n)).alias(n) for n in EVENT_FIELDS],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(valid, "event").otherwise("rejected").alias("kind"),
    )
    counted = parsed.observe("lines", F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected"))
    query = (
        counted.writeStream.format("parquet")
        .partitionBy("kind")
        .option("path", f"{store}/lines")
        .option("checkpointLocation", f"{store}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    seen = [p.observedMetrics["lines"] for p in query.recentProgress if "lines" in p.observedMetrics]
    read, rejected = (sum(row[c] for row in seen) for c in ("read", "rejected"))
    return {"read": read, "kept": read - rejected, "rejected": rejected}


def stored_events(spark: SparkSession, store: str) -> DataFrame:
    """The valid events of a store, typed like those of `parse_access_log`."""
    return spark.read.parquet(f"{store}/lines").where("kind = 'event'").drop("kind", "line")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines of a store that are no valid event: `seq`, `pt` and the raw `line`."""
    return spark.read.parquet(f"{store}/lines").where("kind = 'rejected'").select("seq", "pt", "line")
