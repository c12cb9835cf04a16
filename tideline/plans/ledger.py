"""Checking a ledger export: readable entries, totals per account, balances that do not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.parsing import LEDGER_COLUMNS, parse_csv_lines
from tideline.sources.tables import read_table

MONEY = "decimal(18,2)"


def ledger_records(lines: DataFrame) -> DataFrame:
    """The records of a ledger export (`line_no`, `line`) as text columns; its first line is the header."""
    header = lines.agg(F.min("line_no")).first()[0]
    return parse_csv_lines(lines.where(F.col("line_no") > F.lit(header).cast("long")), LEDGER_COLUMNS, keep=("line_no",))


def _number(text: str, pattern: str, to: str) -> Column:
    """A number written with surrounding blanks and thousands commas; null if it is none."""
    bare = F.regexp_replace(text, r"^\s+|\s+\z|,", "")
    return F.when(bare.rlike(rf"^{pattern}\z"), bare.try_cast(to))


def _typed(records: DataFrame) -> DataFrame:
    money = r"[+-]?[0-9]+(\.[0-9]{1,2})?"
    names = {"c": "cAmount", "d": "dAmount", "b": "bal"}
    return records.withColumns({"n": _number("seq", r"\+?[0-9]+", "bigint"), **{k: _number(v, money, MONEY) for k, v in names.items()}})


READABLE = "aid is not null and n > 0 and c is not null and d is not null and b is not null"


def unreadable_records(records: DataFrame) -> DataFrame:
    """Records without an account, a position above 0 or plain amounts; they count nowhere."""
    return _typed(records).where(~F.coalesce(F.expr(READABLE), F.lit(False))).select(*records.columns)


def checked_entries(records: DataFrame) -> DataFrame:
    """Each account's entries with the balance `expected` after the entry before.

    Of entries with one account and position, the last line counts. `expected` is null where
    the entry before is missing. Entries meet by account and position, so the entries of a
    large account are spread over tasks.
    """
    last = F.max(F.struct("line_no", "c", "d", "b")).alias("e")
    entries = _typed(records).where(READABLE).groupBy("aid", "n").agg(last).select("aid", "n", "e.c", "e.d", "e.b")
    before = entries.select("aid", (F.col("n") + 1).alias("n"), F.col("b").alias("before"))
    opening = F.when(F.col("n") == 1, F.lit(0).cast(MONEY)).otherwise(F.col("before"))
    return entries.join(before, ["aid", "n"], "left").select("aid", "n", "c", "d", "b", (opening + F.col("d") - F.col("c")).alias("expected"))


def wrong_entries(records: DataFrame) -> DataFrame:
    """Entries whose balance is not the one expected."""
    return checked_entries(records).where("b <> expected").select("aid", F.col("n").alias("seq"), F.col("b").alias("balance"), "expected")


def account_totals(records: DataFrame) -> DataFrame:
    """Per account: entries, totals, closing balance, missing positions and wrong balances."""
    return checked_entries(records).groupBy("aid").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("c").cast("decimal(28,2)").alias("c_total"),
        F.sum("d").cast("decimal(28,2)").alias("d_total"),
        F.max(F.struct("n", "b"))["b"].alias("balance"),
        (F.max("n") - F.count(F.lit(1))).alias("missing"),
        F.count_if(F.col("b") != F.col("expected")).alias("wrong"),
    )


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, closing balance, missing entries and wrong running balances of each account."""
    return account_totals(ledger_records(read_table(spark, data_dir, "ledger_csv")))


def write_ledger_check(lines: DataFrame, folder: str) -> None:
    """Write the check of an export to a new folder: tables `accounts`, `wrong` and `unreadable`."""
    records = ledger_records(lines)
    for name, table in (("accounts", account_totals), ("wrong", wrong_entries), ("unreadable", unreadable_records)):
        table(records).write.parquet(f"{folder}/{name}")
