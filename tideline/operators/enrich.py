"""Address enrichment: join events to an IP lookup table, or build that table remotely."""

from __future__ import annotations

import queue
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import not_blank

LOOKUP_FIELDS = ["ip", "status", "info", "infocode", "country", "province", "city", "district", "isp", "location"]

# Largest lookup table broadcast to every task; above it the join is left to a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000

# Addresses that a task answers from an offline table of replies.
ADDRESSES_PER_GROUP = 50_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`broadcast(df)` when a count proves it holds at most `max_rows` rows, else `df`."""
    return F.broadcast(df) if df.count() <= max_rows else df


def province_dim(lookup: DataFrame) -> DataFrame:
    """(ip, province) of lookup replies with a non-blank province (failed replies have none)."""
    return lookup.select("ip", "province").where(not_blank(F.col("province")))


def enrich_counts(counts: DataFrame, lookup: DataFrame, max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner-join pre-aggregated rows (with an `ip` column) to the provinces of `lookup`.

    Callers count per ip first, so the join sees one row per (ip, dims) rather than one
    per event; a hot address is a single row and cannot skew the join.
    """
    dim = sized_broadcast(province_dim(lookup), max_broadcast_rows)
    return counts.join(dim, on="ip", how="inner")


def launches_by_province(launches: DataFrame, lookup: DataFrame, dims: Sequence[str] = ("nu",)) -> DataFrame:
    """Count launches per (province, *dims), dropping unmatched and blank-province rows."""
    per_ip = launches.where(not_blank(F.col("ip"))).groupBy("ip", *dims).agg(F.count(F.lit(1)).alias("n"))
    joined = enrich_counts(per_ip, lookup)
    return joined.groupBy("province", *dims).agg(F.sum("n").cast("long").alias("count"))


Resolver = Callable[[str], dict | None]


def look_up_all(ips: Iterable[str], resolve: Resolver, limit: int, timeout_s: float) -> Iterator[tuple[str, dict | None, Exception | None]]:
    """Yield (ip, reply, error) of each distinct address, with at most `limit` lookups running.

    A lookup's time starts when the lookup does. One that runs out of time gives a TimeoutError
    and frees its place, so addresses that hang hold up no others.
    """
    answers: queue.SimpleQueue = queue.SimpleQueue()

    def call(ip: str) -> None:
        try:
            answers.put((ip, resolve(ip), None))
        except Exception as exc:
            answers.put((ip, None, exc))

    waiting, running = deque(ips), {}
    while waiting or running:
        while waiting and len(running) < limit:
            ip = waiting.popleft()
            running[ip] = time.monotonic()
            threading.Thread(target=call, args=(ip,), daemon=True).start()
        oldest = next(iter(running))
        try:
            ip, reply, exc = answers.get(timeout=max(0.0, running[oldest] + timeout_s - time.monotonic()))
        except queue.Empty:
            del running[oldest]
            yield oldest, None, TimeoutError(f"no reply within {timeout_s} s")
            continue
        if running.pop(ip, None) is not None:
            yield ip, reply, exc


def _replies(ips: Iterable[str], resolve: Resolver, limit: int, timeout_s: float, on_error: str) -> pd.DataFrame:
    rows = []
    for ip, reply, exc in look_up_all(ips, resolve, limit, timeout_s):
        if reply is not None:
            rows.append({c: (ip if c == "ip" else reply.get(c)) for c in LOOKUP_FIELDS})
        elif on_error == "raise":
            raise RuntimeError(f"address lookup failed for {ip!r}") from exc
    return pd.DataFrame(rows, columns=LOOKUP_FIELDS, dtype=object)


def resolve_addresses(
    addresses: DataFrame,
    resolver_factory: Callable[[], Resolver] | None = None,
    on_error: str = "raise",
    timeout_s: float = 5.0,
    max_in_flight: int = 10_000,
    ip_col: str = "ip",
    offline: DataFrame | None = None,
) -> DataFrame:
    """Look up each distinct non-blank address once through a remote resolver, in parallel tasks.

    `resolver_factory()` runs once per task and returns `resolve(ip) -> reply dict or
    None` (None or an exception is a failed lookup). At most `max_in_flight` lookups run at
    once over all tasks, each for `timeout_s` at most. With `on_error='raise'` any failed or
    timed-out lookup fails the job; with 'drop' the address is left out. The result has the
    ten reply fields, one row per address.

    `offline`, a table of replies such as an offline geolocation database, answers in place of a
    resolver. Each task then holds the replies to its own addresses only.
    """
    if on_error not in ("raise", "drop"):
        raise ValueError("on_error must be 'raise' or 'drop'")
    distinct = addresses.select(F.col(ip_col).alias("ip")).where(not_blank(F.col("ip"))).distinct()
    schema = ", ".join(f"{c} string" for c in LOOKUP_FIELDS)
    if offline is not None:
        groups = -(-distinct.count() // ADDRESSES_PER_GROUP) or 1
        group = F.pmod(F.xxhash64("ip"), F.lit(groups))

        def answer(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            by_ip = {reply["ip"]: reply for reply in held.to_dict("records")}
            return _replies(asked["ip"], by_ip.get, max(1, min(100, max_in_flight // groups)), timeout_s, on_error)

        known = offline.select(*LOOKUP_FIELDS).join(distinct, "ip", "left_semi")
        return distinct.groupBy(group).cogroup(known.groupBy(group)).applyInPandas(answer, schema)

    # As many partitions as may run, so that the shares of all tasks stay within the limit.
    tasks = min(distinct.sparkSession.sparkContext.defaultParallelism, max_in_flight)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resolve = resolver_factory()
        for pdf in batches:
            yield _replies(pdf["ip"], resolve, max_in_flight // tasks, timeout_s, on_error)

    return distinct.repartition(tasks, "ip").mapInPandas(run, schema)
