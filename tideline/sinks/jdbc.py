"""Relational upsert: stage a batch, then apply one MERGE into the target table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_counts(target: DataFrame, updates: DataFrame, key: str = "value", value: str = "count", update_key: str | None = None) -> DataFrame:
    """The target table after merging `updates` by key: replace matches, insert the rest.

    Target rows with no update stay as they are. Counts are overwritten, never added, so
    merging the same updates twice gives the same table.
    """
    uk = update_key or key
    u = updates.select(F.col(uk).alias("__k"), F.col(value).alias("__new"))
    merged = target.join(u, target[key].eqNullSafe(u["__k"]), "full_outer")
    return merged.select(
        F.coalesce(F.col(key), F.col("__k")).alias(key),
        F.coalesce(F.col("__new"), F.col(value)).cast("long").alias(value),
    )


def merge_statement(target: str, staging: str, key: str = "value", value: str = "count") -> str:
    """ANSI MERGE of a staging table into `target` on `key`, overwriting `value`."""
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {value} = s.{value} "
        f"WHEN NOT MATCHED THEN INSERT ({key}, {value}) VALUES (s.{key}, s.{value})"
    )


def jdbc_upsert(batch: DataFrame, url: str, target: str, staging: str, key: str = "value", value: str = "count", properties: dict | None = None) -> None:
    """Write `batch` to `staging` (overwritten) and merge it into `target` in one statement.

    Usable as a `foreachBatch` function: replaying a batch rewrites the same staging rows
    and the merge sets the same absolute values.
    """
    props = dict(properties or {})
    batch.select(key, value).write.mode("overwrite").jdbc(url, staging, properties=props)
    spark = batch.sparkSession
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge_statement(target, staging, key, value))
        stmt.close()
    finally:
        conn.close()
