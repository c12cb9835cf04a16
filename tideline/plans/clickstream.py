"""The clickstream jobs over the raw access log: launch counts, new devices, top products.

Each job function takes `(spark, data_dir)` (a folder holding `access_log.parquet` and,
where needed, `ip_info.parquet`) plus parameters, and returns its result DataFrame. The
`*_hash` companions render the dated key-value hash that a job publishes; writing it is
`tideline.sinks.hashes.write_hash_partitions`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.access_json import access_json
from tideline.functions.dates import dated_key
from tideline.functions.text import not_blank
from tideline.operators import launches as L
from tideline.operators.enrich import (
    launches_by_province,
    province_dim,
    resolve_addresses,
    sized_broadcast,
)
from tideline.operators.lateness import with_max_seen, window_open
from tideline.operators.parsing import parse_access_log as _parse
from tideline.operators.ranking import top_k
from tideline.operators.scan import bucket_bounds
from tideline.operators.windows import bounds_as_timestamps, last_window_start
from tideline.session import new_work_dir
from tideline.sinks.hashes import composite_hash_rows, field_text, hash_rows
from tideline.sources.tables import read_table
from tideline.streaming.first_seen import FirstLaunches

DEFAULT_RUN_DATE = _dt.date(2026, 3, 2)

# Hash name prefixes of the published launch counts.
OS_PREFIX = "access-user-os"
VERSION_PREFIX = "access-user-version"
PROVINCE_PREFIX = "access-user-province"
PROVINCE_CHANNEL_PREFIX = "access-user-province-channel"
DEVICE_PREFIX = "access-newuser-device"

# Sliding product windows: 5 minutes, sliding every 30 seconds, 20 s watermark delay.
PRODUCT_WINDOW_MS = 5 * 60 * 1000
PRODUCT_SLIDE_MS = 30 * 1000
PRODUCT_DELAY_MS = 20 * 1000


def events(spark: SparkSession, data_dir: str, fields: tuple[str, ...] | None = None) -> DataFrame:
    """Valid typed app events of the data folder's access log (only `fields`, if given)."""
    return _parse(read_table(spark, data_dir, "access_log"), fields=fields)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed app events, one row per valid access line (seq, pt and the twelve fields)."""
    return events(spark, data_dir)


def startup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches: valid events whose event is exactly 'startup'."""
    return L.startup_events(events(spark, data_dir))


def product_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product interactions: valid events not exactly 'startup' (null passes) with a product."""
    return L.product_events(events(spark, data_dir))


def project_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each launch as its grouping fields (os, nu) and a count of one, ready to be summed."""
    return L.startup_events(events(spark, data_dir, ("event", "os", "nu"))).select("seq", "os", "nu", F.lit(1).cast("long").alias("one"))


def enrich_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches with a non-blank ip resolved to a non-blank province through the lookup table.

    A many-to-one equi-join on ip; the lookup side is broadcast behind a row-count check.
    """
    launches = L.startup_events(events(spark, data_dir, ("event", "ip", "channel", "nu")), require_ip=True).select("seq", "ip", "channel", "nu")
    return launches.join(sized_broadcast(province_dim(_lookup(spark, data_dir))), on="ip", how="inner").select(
        "seq", "ip", "province", "channel", "nu"
    )


def startups_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per (os, nu): counts events, not users."""
    return L.count_by(L.startup_events(events(spark, data_dir, ("event", "os", "nu"))), ["os", "nu"])


def startups_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per (version, nu)."""
    return L.count_by(L.startup_events(events(spark, data_dir, ("event", "version", "nu"))), ["version", "nu"])


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_info")


def startups_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per (province, nu), the province resolved from the client address."""
    launches = L.startup_events(events(spark, data_dir, ("event", "ip", "nu")), require_ip=True)
    return launches_by_province(launches, _lookup(spark, data_dir), ["nu"]).select("province", "nu", "count")


def startups_by_province_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """App launches per (province, channel, nu)."""
    launches = L.startup_events(events(spark, data_dir, ("event", "ip", "channel", "nu")), require_ip=True)
    return launches_by_province(launches, _lookup(spark, data_dir), ["channel", "nu"]).select(
        "province", "channel", "nu", "count"
    )


def startups_by_province_channel_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches per (province, nu) labelled with the channel of the group's first launch."""
    launches = L.startup_events(events(spark, data_dir, ("event", "ip", "channel", "nu")), require_ip=True)
    dim = sized_broadcast(province_dim(_lookup(spark, data_dir)))
    matched = launches.select("seq", "ip", "channel", "nu").join(dim, on="ip", how="inner")
    return L.literal_channel_counts(matched)


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (os, device)'s first launch (smallest seq), all columns copied."""
    return L.first_rows(L.startup_events(events(spark, data_dir)), ["os", "device"])


def new_devices_approx(spark: SparkSession, data_dir: str, expected_devices: int = 10_000, runs: int = 4) -> DataFrame:
    """First launches per (os, device), found with a compact summary of the devices seen so far.

    A subset of `new_devices` (same rows): a new device that the summary takes for a known one is
    missed, at a rate of about 1%. The log is read in `runs` stretches of `seq`, each asking the
    summary that the earlier ones left.
    """
    lines = read_table(spark, data_dir, "access_log")
    cuts = bucket_bounds(lines, "seq", -(-lines.count() // runs) or 1, runs)
    job = FirstLaunches(new_work_dir(spark, "first-launches"), expected_devices)
    for run, (low, high) in enumerate(zip([None, *cuts], [*cuts, None])):
        after = F.lit(True) if low is None else F.col("seq") >= low
        job.process(lines.where(after if high is None else after & (F.col("seq") < high)), run)
    return job.read(spark)


def device_registry(first_launches: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Registry hash rows: per non-null device, the uid of its latest first launch."""
    latest = L.latest_value(first_launches, "device", "uid")
    return hash_rows(latest, dated_key(DEVICE_PREFIX, run_date), ["device"], "uid")


def device_registry_sink(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The new-device registry hash: field device, value uid."""
    return device_registry(new_devices(spark, data_dir), run_date)


def os_hash(counts: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return hash_rows(counts, dated_key(OS_PREFIX, run_date), ["os", "nu"], "count")


def version_hash(counts: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return hash_rows(counts, dated_key(VERSION_PREFIX, run_date), ["version", "nu"], "count")


def province_hash(counts: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return hash_rows(counts, dated_key(PROVINCE_PREFIX, run_date), ["province", "nu"], "count")


def province_channel_hash(counts: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    return hash_rows(counts, dated_key(PROVINCE_CHANNEL_PREFIX, run_date), ["province", "channel", "nu"], "count")


def hash_sink_composite(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Province-channel counts as dated hash rows, keeping the grouping columns."""
    counts = startups_by_province_channel(spark, data_dir)
    return composite_hash_rows(counts, PROVINCE_CHANNEL_PREFIX, run_date, ["province", "channel", "nu", "count"])


def launch_counts_all(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The OS, version, province and province-channel hashes from one pass over the log.

    Launches are reduced once to one row per (os, version, ip, channel, nu); that small
    table is enriched with the province and aggregated by all four groupings in a single
    GROUPING SETS aggregate. Province groupings count only launches with a non-blank,
    resolved address.
    """
    launches = L.startup_events(events(spark, data_dir, ("event", "os", "version", "ip", "channel", "nu")))
    pre = launches.groupBy("os", "version", "ip", "channel", "nu").agg(F.count(F.lit(1)).alias("n"))
    dim = sized_broadcast(province_dim(_lookup(spark, data_dir)))
    enriched = pre.join(dim, on="ip", how="left").withColumn(
        "province", F.when(not_blank(F.col("ip")), F.col("province"))
    )
    grouped = spark.sql(
        """
        SELECT os, version, province, channel, nu,
               grouping(os) AS g_os, grouping(version) AS g_version,
               grouping(province) AS g_province, grouping(channel) AS g_channel,
               sum(n) AS all_n,
               sum(CASE WHEN province IS NOT NULL THEN n END) AS matched_n
        FROM {launches}
        GROUP BY GROUPING SETS ((os, nu), (version, nu), (province, nu), (province, channel, nu))
        """,
        launches=enriched,
    )
    d = dated_key
    is_os = F.col("g_os") == 0
    is_version = F.col("g_version") == 0
    is_province = (F.col("g_province") == 0) & (F.col("g_channel") == 1)
    hashes = (
        F.when(is_os, F.lit(d(OS_PREFIX, run_date)))
        .when(is_version, F.lit(d(VERSION_PREFIX, run_date)))
        .when(is_province, F.lit(d(PROVINCE_PREFIX, run_date)))
        .otherwise(F.lit(d(PROVINCE_CHANNEL_PREFIX, run_date)))
    )
    field = (
        F.when(is_os, field_text([F.col("os"), F.col("nu")]))
        .when(is_version, field_text([F.col("version"), F.col("nu")]))
        .when(is_province, field_text([F.col("province"), F.col("nu")]))
        .otherwise(field_text([F.col("province"), F.col("channel"), F.col("nu")]))
    )
    value = F.when(is_os | is_version, F.col("all_n")).otherwise(F.col("matched_n"))
    return (
        grouped.select(hashes.alias("hash"), field.alias("field"), value.cast("string").alias("value"))
        .where(F.col("value").isNotNull())
    )


def enrich_remote_lookup(spark: SparkSession, data_dir: str, on_error: str = "raise") -> DataFrame:
    """Resolve each distinct non-blank client address once; an address without a reply fails the job, or is dropped.

    The folder's `ip_info` replies stand in for the remote geolocation service. Jobs with a
    service pass its resolver to `tideline.operators.enrich.resolve_addresses`, and
    `tideline.streaming.addresses` keeps the replies between runs.
    """
    return resolve_addresses(events(spark, data_dir, ("ip",)), on_error=on_error, offline=_lookup(spark, data_dir))


def products_with_lateness(app_events: DataFrame, **scan_opts) -> DataFrame:
    """Product events with the largest event time that had arrived before each of them."""
    prod = L.product_events(app_events).select(
        "seq",
        "time",
        "event",
        F.col("product.category").alias("category"),
        F.col("product.name").alias("product"),
    )
    scan_opts.setdefault("materialize", True)
    return with_max_seen(prod, "time", "max_seen_time", **scan_opts)


def _product_events_with_lateness(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    scan_opts.setdefault("bounds_from", read_table(spark, data_dir, "access_log"))
    return products_with_lateness(events(spark, data_dir, ("event", "product", "time")), **scan_opts)


def count_product_windows(products: DataFrame) -> DataFrame:
    """Counts per (event, category, product) and sliding window of `products_with_lateness` rows.

    A record's open windows are consecutive, so records are first counted by their oldest and
    newest open window; only those counts are spread over windows.
    """
    newest = last_window_start(F.col("time"), PRODUCT_SLIDE_MS)
    closed = last_window_start(F.col("max_seen_time") - F.lit(PRODUCT_DELAY_MS + PRODUCT_WINDOW_MS), PRODUCT_SLIDE_MS)
    oldest = F.greatest(newest - F.lit(PRODUCT_WINDOW_MS - PRODUCT_SLIDE_MS), closed + F.lit(PRODUCT_SLIDE_MS))
    keys = ["event", "category", "product"]
    panes = products.groupBy(*keys, oldest.alias("oldest"), newest.alias("newest")).agg(F.count(F.lit(1)).alias("n")).where("oldest <= newest")
    starts = F.explode(F.sequence("oldest", "newest", F.lit(PRODUCT_SLIDE_MS).cast("long")))
    counts = panes.select(*keys, "n", starts.alias("__ws")).groupBy(*keys, "__ws").agg(F.sum("n").alias("count"))
    counts = bounds_as_timestamps(counts.withColumn("__we", F.col("__ws") + F.lit(PRODUCT_WINDOW_MS)))
    return counts.select(*keys, "window_start", "window_end", "count")


def sliding_product_count(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Product interactions per (event, category, product) in 5 min windows sliding by 30 s.

    A record is left out of each window that had closed when it arrived (window end at
    or before the largest earlier event time minus 20 s) and still counts in the rest.
    """
    return count_product_windows(_product_events_with_lateness(spark, data_dir, **scan_opts))


def rank_products(counts: DataFrame, k: int = 3) -> DataFrame:
    """Top `k` products per (event, category, window) by count, ties by product (nulls first)."""
    ranked = top_k(
        counts,
        ["event", "category", "window_start"],
        [F.col("count").desc(), F.col("product").asc_nulls_first()],
        k,
    )
    return ranked.select("event", "category", "window_start", "window_end", F.col("rank").cast("int"), "product", "count")


def top_products(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """The three most-counted products per event type, category and sliding window."""
    return rank_products(sliding_product_count(spark, data_dir, **scan_opts))


def ranked_list_lines(ranked: DataFrame) -> DataFrame:
    """One JSON text line per (event, category, window): its ranked product list."""
    entry = F.struct("rank", "product", "count")
    return ranked.groupBy("event", "category", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(entry)).alias("top")
    ).select(F.to_json(F.struct("event", "category", "window_start", "window_end", "top")).alias("line"))


def late_access_events(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Product events that every containing window had closed on: the late side output."""
    prod = _product_events_with_lateness(spark, data_dir, **scan_opts)
    latest_end = last_window_start(F.col("time"), PRODUCT_SLIDE_MS) + F.lit(PRODUCT_WINDOW_MS)
    late = prod.where(~window_open(latest_end, F.col("max_seen_time"), PRODUCT_DELAY_MS))
    return late.select("seq", "time", "max_seen_time", "event", "category", "product")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events as compact JSON lines without null or empty values."""
    return events(spark, data_dir).select("seq", access_json().alias("json"))


def kafka_sink(spark: SparkSession, data_dir: str, topic: str = "access-clean") -> DataFrame:
    """Cleaned events as topic messages: key the device, value the event's JSON line."""
    ev = events(spark, data_dir)
    return ev.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("int").alias("partition"),
        F.col("device").alias("key"),
        access_json().alias("value"),
    )
