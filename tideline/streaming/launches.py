"""Streaming launch counts and first-seen devices over a stream of access lines.

Input is a streaming DataFrame with `seq`, `pt` and `line` columns (access lines landed
as Parquet files, or a topic shaped that way). Counts live in Spark's checkpointed state
store and the devices seen in a table written per micro-batch, so a stop and restart from
the checkpoint neither loses nor double counts input.
For large state, run with the RocksDB state store provider
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.access_json import EVENT_SCHEMA
from tideline.operators import launches as L
from tideline.operators.enrich import province_dim, sized_broadcast
from tideline.operators.parsing import classify_access_lines, launches_and_rejected, rejected_lines, valid_events
from tideline.sinks.hashes import hash_rows
from tideline.streaming.files import read_landed, spread
from tideline.streaming.sinks import AppendLog, KeyedUpdates, append_batch_writer, keyed_batch_writer


def _start(writer, checkpoint: str, trigger: dict | None):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))


def store_launches(lines: DataFrame, fields: Sequence[str], store: str, trigger: dict | None = None):
    """Parse a stream of access lines once into the folder `store`, for the streams that read `stored_lines`.

    Kept are launches with their event `fields`, and rejected lines as they came. Spark's file sink
    commits each exactly once.
    """
    kept = launches_and_rejected(classify_access_lines(spread(lines)), tuple(fields))
    writer = kept.writeStream.format("parquet").partitionBy("kind").option("path", f"{store}/lines")
    return _start(writer, f"{store}/progress", trigger).start()


def stored_lines(spark: SparkSession, store: str, fields: Sequence[str]) -> DataFrame:
    """Stream of what `store_launches` kept with the same `fields`."""
    types = ", ".join(f"{n} {EVENT_SCHEMA[n].dataType.simpleString()}" for n in fields)
    return read_landed(spark, f"{store}/lines", f"seq bigint, pt timestamp, {types}, line string, kind string")


def start_rejects_log(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Log the stream's invalid access lines (seq, pt, line) with the exactly-once file sink.

    `lines` are access lines, or `stored_lines`, which are parsed already.
    """
    if "kind" in lines.columns:
        bad = lines.where("kind = 'rejected'").select("seq", "pt", "line")
    else:
        bad = rejected_lines(classify_access_lines(spread(lines)))
    return _start(bad.writeStream.format("parquet").option("path", path), checkpoint, trigger).start()


def launch_counts(lines: DataFrame, dims: Sequence[str], lookup: DataFrame | None = None) -> DataFrame:
    """Streaming launch counts per `dims`; with `lookup`, launches are resolved to a province.

    `lines` are access lines, or `stored_lines`, which are parsed already. The lookup join is a
    stream-static join: every micro-batch is joined to the province table (broadcast behind a
    row-count check) as it stands.
    """
    if "kind" in lines.columns:
        ev = lines.where("kind = 'launch'")
    else:
        ev = valid_events(classify_access_lines(spread(lines)), fields=tuple({"event", "ip", *dims}))
    launches = L.startup_events(ev, require_ip=lookup is not None)
    if lookup is not None:
        launches = launches.join(sized_broadcast(province_dim(lookup)), on="ip", how="inner")
    return L.count_by(launches, dims)


def run_launch_counts(
    lines: DataFrame,
    dims: Sequence[str],
    table_path: str,
    checkpoint: str,
    hash_key: str | None = None,
    client_factory=None,
    lookup: DataFrame | None = None,
    trigger: dict | None = None,
):
    """Start the streaming count; returns (query, KeyedUpdates table).

    Update mode hands each micro-batch only the keys whose counts changed, with their
    absolute counts; they are stored per batch and, with `hash_key`, set as hash fields.
    """
    counts = launch_counts(lines, dims, lookup)
    table = KeyedUpdates(table_path, dims)
    to_hash = (lambda b: hash_rows(b, hash_key, list(dims), "count")) if hash_key else None
    writer = _start(counts.writeStream.outputMode("update"), checkpoint, trigger)
    return writer.foreachBatch(keyed_batch_writer(table, to_hash, client_factory)).start(), table


def first_launches(lines: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """The first launch (smallest seq) of each (os, device) among `lines` that is not in `seen`."""
    firsts = L.first_rows(L.startup_events(valid_events(classify_access_lines(lines))), ["os", "device"])
    if seen is None:
        return firsts
    known = seen.select(F.col("os").alias("seen_os"), F.col("device").alias("seen_device"))
    return firsts.join(known, F.col("os").eqNullSafe(F.col("seen_os")) & F.col("device").eqNullSafe(F.col("seen_device")), "left_anti")


def run_new_devices(
    lines: DataFrame,
    log_path: str,
    checkpoint: str,
    registry_key: str | None = None,
    client_factory=None,
    trigger: dict | None = None,
):
    """Start the first-launch stream; returns (query, AppendLog of emitted rows).

    Each (os, device) is emitted once over the stream's life. The log is also the memory of the
    pairs seen: a micro-batch is compared with what earlier ones emitted, so a replay emits the
    same rows again into its own folder. Keep the log as long as the checkpoint.

    With `registry_key`, each micro-batch also sets the registry hash: per device, the
    uid of its latest first launch in the batch, so the hash ends with the latest one.
    """
    log = AppendLog(log_path)

    def to_hash(batch: DataFrame) -> DataFrame:
        return hash_rows(L.latest_value(batch, "device", "uid"), registry_key, ["device"], "uid")

    write = append_batch_writer(log, to_hash if registry_key else None, client_factory)

    def process(batch: DataFrame, batch_id: int) -> None:
        write(first_launches(spread(batch), log.read_before(batch.sparkSession, batch_id)), batch_id)

    return _start(lines.writeStream, checkpoint, trigger).foreachBatch(process).start(), log
