"""Account-balance jobs over a topic of balance messages (`balance_feed`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.parsing import parse_balances
from tideline.operators.ranking import top_k
from tideline.operators.scan import prefix_aggregates
from tideline.operators.tokens import distinct_records
from tideline.sources.tables import read_table

ASSET = 1


def asset_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct balance records of asset accounts, balances as exact decimals."""
    recs = distinct_records(read_table(spark, data_dir, "balance_feed"))
    return parse_balances(recs).where(F.col("type") == ASSET)


def _per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = asset_balances(spark, data_dir).where(F.col("balance").isNotNull())
    return rows.withColumn("w", F.window("ts", "1 second"))


def tumbling_min_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest balance per user and second, with the unit of the window's first record."""
    rows = _per_second(spark, data_dir)
    return rows.groupBy("w", "userId").agg(
        F.min("balance").alias("balance"),
        F.min(F.struct("ts", "partition", "offset", "unitId"))["unitId"].alias("unitId"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "userId", "balance", "unitId")


def lowest_balances(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per unit and second, the `k` users with the lowest balance, ascending."""
    rows = _per_second(spark, data_dir)
    per_user = rows.groupBy("unitId", "w", "userId").agg(F.min("balance").alias("balance"))
    ranked = top_k(per_user, ["unitId", "w"], [F.col("balance").asc(), F.col("userId").asc()], k)
    return ranked.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "unitId", F.col("rank").cast("int"), "userId", "balance"
    )


ACCOUNT = ("userId", "type")


def account_moments(messages: DataFrame) -> DataFrame:
    """The state (`record`) that each account's messages leave at each moment; the last record of a moment counts."""
    rows = parse_balances(messages).where("balance is not null")
    return latest_moments(rows.select(*ACCOUNT, "ts", F.struct("partition", "offset", "balance", "unitId").alias("record")))


def latest_moments(moments: DataFrame) -> DataFrame:
    """One row per account and moment: the record with the largest partition, then offset."""
    return moments.groupBy(*ACCOUNT, "ts").agg(F.max("record").alias("record"))


def with_periods(moments: DataFrame, **scan_opts) -> DataFrame:
    """Add `opens` (the account's state changes at this moment) and `valid_to` (its next change, null for none).

    Both look along an account's moments by prefix scans, forwards and then backwards, so one
    account with very many records is spread over tasks.
    """
    state = F.struct("record.balance", "record.unitId")
    timed = moments.select(*ACCOUNT, "ts", "record", F.unix_micros("ts").alias("at"))
    known = prefix_aggregates(timed, "at", {"before": ("max", F.struct("at", state.alias("state")))}, ACCOUNT, inclusive=False, materialize=True, **scan_opts)
    changes = known.select(*ACCOUNT, "ts", "record", (-F.col("at")).alias("back"), (~F.col("before.state").eqNullSafe(state)).alias("opens"))
    later = {"valid_to": ("min", F.when(F.col("opens"), F.col("ts")))}
    return prefix_aggregates(changes, "back", later, ACCOUNT, inclusive=False, materialize=True, **scan_opts).drop("back")


def history_rows(moments: DataFrame) -> DataFrame:
    """The periods of a table made by `with_periods`: each account's balance and unit from one change to the next."""
    return moments.where("opens").select(*ACCOUNT, "record.balance", "record.unitId", F.col("ts").alias("valid_from"), "valid_to")


def balance_history(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Every account's balance and unit at any moment, as periods; the open period holds the current state."""
    return history_rows(with_periods(account_moments(read_table(spark, data_dir, "balance_feed")), **scan_opts))
