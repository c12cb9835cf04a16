"""The replies of a geolocation service, kept in a stored table so that no address is asked for twice."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.text import not_blank
from tideline.operators.enrich import LOOKUP_FIELDS
from tideline.operators.parsing import parse_access_log
from tideline.streaming.sinks import Snapshots

REPLY = [c for c in LOOKUP_FIELDS if c != "ip"]
BOOK = "ip string, first_seen timestamp, answered boolean, " + ", ".join(f"{c} string" for c in REPLY)


class AddressBook:
    """Every client address seen so far, with its reply, below the folder `root`.

    `ask` turns a table of addresses (`ip`) into their replies and leaves out those without one, as
    `partial(resolve_addresses, resolver_factory=..., on_error="drop")` does. With `retry`, later runs
    ask again for addresses that got no reply.
    """

    def __init__(self, root: str, ask: Callable[[DataFrame], DataFrame], retry: bool = False):
        self.book, self.ask, self.retry = Snapshots(f"{root.rstrip('/')}/book"), ask, retry

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: look up the addresses of new access lines that the book lacks."""
        spark = batch.sparkSession
        stored, _ = self.book.before(spark, batch_id)
        book = spark.createDataFrame([], BOOK) if stored is None else stored
        lines = parse_access_log(batch, fields=("ip",)).where(not_blank(F.col("ip")))
        seen = lines.groupBy("ip").agg(F.min("pt").alias("first_seen")).persist()
        try:
            settled = book.where("answered") if self.retry else book
            # Kept at once, so that a later step doesn't ask a second time.
            replies = self.ask(seen.select("ip").join(settled, "ip", "left_anti")).checkpoint()
            found = replies.select("ip", F.lit(None).cast("timestamp").alias("first_seen"), F.struct(*REPLY).alias("reply"))
            noted = book.select("ip", "first_seen", F.when(F.col("answered"), F.struct(*REPLY)).alias("reply"))
            both = noted.unionByName(found).unionByName(seen, allowMissingColumns=True)
            merged = both.groupBy("ip").agg(F.min("first_seen").alias("first_seen"), F.max("reply").alias("reply"))
            self.book.write(merged.select("ip", "first_seen", F.col("reply").isNotNull().alias("answered"), *[f"reply.{c}" for c in REPLY]), None, batch_id)
        finally:
            seen.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """The book as the last run left it; it serves as the lookup table of the jobs by province."""
        stored, _ = self.book.before(spark, 1 << 62)
        return spark.createDataFrame([], BOOK) if stored is None else stored


def run_address_book(lines: DataFrame, job: AddressBook, checkpoint: str, trigger: dict | None = None):
    """Bring the book up to date with the access lines (`seq`, `pt`, `line`) that landed since the last run."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
