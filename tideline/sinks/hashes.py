"""Key-value hash publishing: render (key, field, value) rows and write them per partition.

A hash is a named map of text fields to text values, as a key-value store keeps it. Rows
are rendered with Spark expressions; writing uses one client per task (never one per
row) through an injected factory, so any store with a `hset(key, mapping)` call fits.
Writes set absolute values, so replaying a batch leaves the hash unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.dates import dated_key


def field_text(cols: Sequence[Column]) -> Column:
    """Join values as text with '_', writing a null value as 'null' (never skipping it)."""
    return F.concat_ws("_", *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def hash_rows(df: DataFrame, key: str | Column, field_cols: Sequence[str], value_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rows `(key, field, value, *keep)`: field joins `field_cols`, value is `value_col` as text."""
    key_col = F.lit(key) if isinstance(key, str) else key
    return df.select(
        key_col.alias("key"),
        field_text([F.col(c) for c in field_cols]).alias("field"),
        F.coalesce(F.col(value_col).cast("string"), F.lit("null")).alias("value"),
        *keep,
    )


def composite_hash_rows(df: DataFrame, prefix: str, run_date, columns: Sequence[str] | None = None) -> DataFrame:
    """Dated-hash rows of a result: field = all columns but the last, value = the last."""
    cols = list(columns or df.columns)
    return hash_rows(df, dated_key(prefix, run_date), cols[:-1], cols[-1], keep=cols[:-1])


ClientFactory = Callable[[], object]


def write_hash_partitions(rows: DataFrame, client_factory: ClientFactory, batch_size: int = 1000) -> None:
    """Write `(key, field, value)` rows with one client per task, in pipelined batches.

    `client_factory()` runs on the executor and must return an object with
    `hset(key, mapping=dict)`. Errors propagate and fail the job.
    """

    def write(partition: Iterable) -> None:
        client = client_factory()
        pending: dict[str, dict[str, str]] = {}
        count = 0
        for row in partition:
            pending.setdefault(row["key"], {})[row["field"]] = row["value"]
            count += 1
            if count >= batch_size:
                for k, mapping in pending.items():
                    client.hset(k, mapping=mapping)
                pending, count = {}, 0
        for k, mapping in pending.items():
            client.hset(k, mapping=mapping)
        close = getattr(client, "close", None)
        if close:
            close()

    rows.select("key", "field", "value").foreachPartition(write)


def redis_client_factory(host: str = "localhost", port: int = 6379, **kwargs) -> ClientFactory:
    """Factory of Redis clients, for `write_hash_partitions`; needs the `redis` package."""

    def make():
        import redis  # imported on the executor

        return redis.Redis(host=host, port=port, decode_responses=True, **kwargs)

    return make


class HashTable:
    """Hashes kept as a Parquet table in a shared folder, for sites without a key-value server.

    Writes are appended with their time, and a field has the value that was written last.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, rows: DataFrame) -> None:
        """Set the fields of `(key, field, value)` rows."""
        rows.select("key", "field", "value", F.current_timestamp().alias("written")).write.mode("append").parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """The `(key, field, value)` rows as they stand."""
        last = F.max(F.struct("written", "value"))["value"]
        return spark.read.parquet(self.folder).groupBy("key", "field").agg(last.alias("value"))
