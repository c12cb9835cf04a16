"""CDN traffic-log jobs: parse, filter, total and running total per domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.parsing import parse_traffic_log as _parse
from tideline.operators.running import running_total as _running
from tideline.operators.tokens import explode_tokens
from tideline.sources.tables import read_table


def parse_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, time, domain, traffic) of every traffic line; a bad line fails the job."""
    return _parse(read_table(spark, data_dir, "traffic_log"))


def filter_domain(spark: SparkSession, data_dir: str, domain: str | None = "mall.example.com") -> DataFrame:
    """Records of one domain, compared exactly and null-safely."""
    return parse_traffic_log(spark, data_dir).where(F.col("domain").eqNullSafe(F.lit(domain)))


def filter_contains(spark: SparkSession, data_dir: str, needle: str = ".com") -> DataFrame:
    """Untrimmed comma pieces of raw lines that contain `needle`, with their position."""
    pieces = explode_tokens(read_table(spark, data_dir, "traffic_log").select("seq", "line"), "line", ",", "token", with_pos=True)
    return pieces.where(F.col("token").contains(needle)).select("seq", F.col("pos").cast("int"), "token")


def traffic_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traffic per domain, dated with the time digits of the domain's first record."""
    rows = parse_traffic_log(spark, data_dir)
    return rows.groupBy("domain").agg(
        F.min(F.struct("seq", "time"))["time"].cast("string").alias("date"),
        F.sum("traffic").alias("total"),
    )


def running_total(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per record, its domain's running traffic total in seq order."""
    rows = parse_traffic_log(spark, data_dir)
    return _running(rows, "domain", "traffic", **scan_opts).select("seq", "domain", "running_total")
