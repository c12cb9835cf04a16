"""Jobs between relational tables: ranged scans, message counts merged into a result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.tokens import count_values
from tideline.plans.ledger import ledger_records
from tideline.plans.words import word_count
from tideline.sinks.jdbc import merge_counts
from tideline.sources.jdbc import id_range
from tideline.sources.tables import read_table, sql_over_tables


def jdbc_scan(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows of the source table with lo <= id <= hi (whole table by default).

    Here the folder's `kv_rows` table is the source; `tideline.sources.jdbc.jdbc_range_scan`
    reads the same rows from a database in parallel id ranges.
    """
    return id_range(read_table(spark, data_dir, "kv_rows"), lo, hi).select("id", "value")


# The analytic query the ad-hoc SQL job runs by default, and the column it reads.
TOP_WORDS_SQL = "SELECT value, count FROM word_totals WHERE count > 0 ORDER BY count DESC, value"
TOP_WORDS_COLUMN = "value"


def jdbc_query(
    spark: SparkSession, data_dir: str, sql: str = TOP_WORDS_SQL, column: str = TOP_WORDS_COLUMN, tables: tuple[str, ...] = ("word_totals",)
) -> DataFrame:
    """Run SQL text over the folder's tables and read the named result column.

    The folder's tables stand in for the analytic database, as views named after the
    tables; `tideline.sources.jdbc.jdbc_query` sends the same text to a database.
    """
    return sql_over_tables(spark, data_dir, sql, tables).select(column)


def table_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source message and merge the counts into the result table."""
    src = read_table(spark, data_dir, "kv_rows").where(F.col("value").isNotNull())
    counts = count_values(src.select("value"), "value")
    return merge_counts(read_table(spark, data_dir, "word_totals"), counts)


def jdbc_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch word counts into the word-totals table, overwriting counts."""
    counts = word_count(spark, data_dir)
    return merge_counts(read_table(spark, data_dir, "word_totals"), counts, update_key="word")


def csv_ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger CSV lines (first line the header) into eight text columns."""
    return ledger_records(read_table(spark, data_dir, "ledger_csv")).drop("line_no")
