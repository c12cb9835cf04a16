"""A stored history of account balances, corrected by runs as messages keep arriving.

The table keeps every moment of an account, also those that changed nothing: a late record may
turn them into changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideline.plans.balances import account_moments, history_rows, latest_moments, with_periods
from tideline.streaming.files import spread
from tideline.streaming.sinks import Snapshots

HISTORY = "userId long, type int, balance decimal(18,2), unitId int, valid_from timestamp, valid_to timestamp"


class BalanceHistory:
    """The history stored below the folder `root`. Options go to the prefix scans."""

    def __init__(self, root: str, **scan_opts):
        self.state, self.scan_opts = Snapshots(f"{root.rstrip('/')}/moments"), scan_opts

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch function: add the batch's messages, in whatever order they come."""
        moments = account_moments(spread(batch, "partition", "offset"))
        stored, _ = self.state.before(batch.sparkSession, batch_id)
        if stored is not None:
            moments = latest_moments(moments.unionByName(stored.select(*moments.columns)))
        self.state.write(with_periods(moments, **self.scan_opts), None, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The history as the last finished run left it."""
        stored, _ = self.state.before(spark, 1 << 62)
        return spark.createDataFrame([], HISTORY) if stored is None else history_rows(stored)


def run_balance_history(messages: DataFrame, job: BalanceHistory, checkpoint: str, trigger: dict | None = None):
    """Add the messages (`partition`, `offset`, `ts`, `value`) that arrived since the last run; a rerun changes nothing."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(job.process).start()
