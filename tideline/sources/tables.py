"""Reading the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` (a Parquet file or folder) under `data_dir`."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of `data_dir` by name; columns are pruned lazily by the plan."""
    return spark.read.parquet(table_path(data_dir, name))


def sql_over_tables(spark: SparkSession, data_dir: str, sql: str, tables: tuple[str, ...]) -> DataFrame:
    """Run Spark SQL text over the named tables of `data_dir`, each visible as a view."""
    for name in tables:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)
