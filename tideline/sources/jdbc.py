"""Relational sources: partitioned table scans and SQL queries over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_range_scan(
    spark: SparkSession,
    url: str,
    table: str,
    id_col: str = "id",
    lo: int | None = None,
    hi: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read `table` in `num_partitions` parallel ranges of `id_col`, keeping lo <= id <= hi.

    A bound that is not given is first read from the table. The bounds become the range
    stride of the parallel reads, and the inclusive filter is pushed into each range query,
    so the database does the filtering.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    least, most = lo, hi
    if lo is None or hi is None:
        found = jdbc_query(spark, url, bounds_sql(table, id_col), properties=props).first()
        least, most = (found[0] if lo is None else lo), (found[1] if hi is None else hi)
    return id_range(reader.options(**range_options(id_col, least, most, num_partitions)).load(), lo, hi, id_col)


def bounds_sql(table: str, id_col: str) -> str:
    """Query for the smallest and the largest id of a table."""
    return f"SELECT min({id_col}) AS lo, max({id_col}) AS hi FROM {table}"


def range_options(id_col: str, lo: int | None, hi: int | None, num_partitions: int) -> dict[str, str]:
    """Reader options for parallel ranges of ids; none for an empty range, which one task reads."""
    if lo is None or hi is None or lo > hi:
        return {}
    return {"partitionColumn": id_col, "lowerBound": str(lo), "upperBound": str(int(hi) + 1), "numPartitions": str(num_partitions)}


def id_range(df: DataFrame, lo: int | None, hi: int | None, id_col: str = "id") -> DataFrame:
    """Rows with lo <= id <= hi (either bound optional); pushed down to the source."""
    if lo is not None:
        df = df.where(F.col(id_col) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(id_col) <= F.lit(hi))
    return df


def jdbc_query(spark: SparkSession, url: str, sql: str, column: str | None = None, properties: dict | None = None) -> DataFrame:
    """Run `sql` on the database and read its result, optionally only `column`."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(column) if column else df
