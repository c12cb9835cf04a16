"""Reports on what users and devices do: visits, retention, purchase funnel, and an audit of launches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import utc_day
from tideline.functions.text import not_blank
from tideline.operators.enrich import sized_broadcast
from tideline.operators.launches import STARTUP
from tideline.operators.scan import prefix_aggregates
from tideline.operators.windows import sessions
from tideline.plans.clickstream import events
from tideline.sources.tables import read_table

VISIT_GAP_MS = 30 * 60 * 1000
YEAR_10000_MS = 253_402_300_800_000


def _happened(event: str) -> Column:
    return F.when(F.col("event") == event, 1)


def device_visits(spark: SparkSession, data_dir: str, gap_ms: int = VISIT_GAP_MS, **scan_opts) -> DataFrame:
    """Each device's visits: runs of events at most `gap_ms` apart, with launches and payments."""
    timed = events(spark, data_dir, ("device", "time", "event")).where("device is not null and time > 0")
    counts = {"events": F.lit(1), "launches": _happened(STARTUP), "payments": _happened("pay")}
    visits = sessions(timed, "time", gap_ms, ["device"], {name: ("count", c) for name, c in counts.items()}, **scan_opts)
    return visits.select("device", F.col("session_start_t").alias("start_time"), F.col("session_last_t").alias("end_time"), *counts)


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices that a channel brought in on a day are active on that and later days.

    Events are first reduced to one row per device and day, so a busy device costs little.
    """
    timed = events(spark, data_dir, ("device", "time", "channel")).where(f"device is not null and time > 0 and time < {YEAR_10000_MS}")
    active = timed.groupBy("device", utc_day(F.col("time")).alias("day")).agg(F.min(F.struct("time", "seq", "channel")).alias("first"))
    cohort = active.withColumn("first", F.min("first").over(Window.partitionBy("device")))
    return cohort.groupBy(F.col("first.channel").alias("channel"), utc_day(F.col("first.time")).alias("cohort_day"), "day").agg(F.count(F.lit(1)).alias("devices"))


def purchase_funnel(spark: SparkSession, data_dir: str, **scan_opts) -> DataFrame:
    """Per product: users who browsed it, then put it into the cart, then paid for it.

    Each step must come later than the one before; equal times are not later. What a user did
    before is carried along by prefix scans, so one very busy user is spread over tasks.
    """
    keys = ["uid", "category", "product"]
    steps = events(spark, data_dir, ("uid", "product", "event", "time")).where("event in ('browse', 'cart', 'pay') and uid is not null and product.name is not null")
    named = steps.select("uid", F.col("product.category").alias("category"), F.col("product.name").alias("product"), "event", "time")
    moments = named.groupBy(*keys, "time").agg(*[F.max(_happened(e)).alias(e) for e in ("browse", "cart", "pay")])

    def before(rows: DataFrame, step: str) -> DataFrame:
        return prefix_aggregates(rows, "time", {f"{step}_before": ("max", F.col(step))}, partition_by=keys, inclusive=False, materialize=True, **scan_opts)

    carted = before(moments, "browse").withColumn("cart", F.when(F.col("browse_before") == 1, F.col("cart")))
    paid = before(carted, "cart").withColumn("pay", F.when(F.col("cart_before") == 1, F.col("pay")))
    users = paid.groupBy(*keys).agg(*[F.max(e).alias(e) for e in ("browse", "cart", "pay")]).where("browse = 1")
    return users.groupBy("category", "product").agg(F.count("browse").alias("browsed"), F.count("cart").alias("carted"), F.count("pay").alias("paid"))


def launch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many access lines reached the province counts and where the others dropped out.

    Lines that are no valid event are all lines less the valid ones, so no line is looked up.
    """
    day = utc_day(F.unix_millis("pt")).alias("day")
    launched = F.coalesce(F.col("event") == STARTUP, F.lit(False))
    address = F.when(launched & not_blank(F.col("ip")), F.col("ip"))
    valid = events(spark, data_dir, ("event", "ip")).groupBy(day, launched.alias("launched"), address.alias("ip")).agg(F.count(F.lit(1)).alias("n"))
    places = read_table(spark, data_dir, "ip_info").where("ip is not null").groupBy("ip").agg(F.max(not_blank(F.col("province"))).alias("placed"))
    outcome = (
        F.when(~F.col("launched"), "other event")
        .when(F.col("ip").isNull(), "no address")
        .when(F.col("placed").isNull(), "unknown address")
        .when(F.col("placed"), "counted")
        .otherwise("no province")
    )
    both = F.inline(F.array(F.struct(outcome.alias("outcome"), F.col("n").alias("lines")), F.struct(F.lit("rejected").alias("outcome"), (-F.col("n")).alias("lines"))))
    found = valid.join(sized_broadcast(places), "ip", "left").select("day", both)
    lines = read_table(spark, data_dir, "access_log").groupBy(day).agg(F.count(F.lit(1)).alias("lines")).select("day", F.lit("rejected").alias("outcome"), "lines")
    return found.union(lines).groupBy("day", "outcome").agg(F.sum("lines").alias("lines")).where("lines > 0")


def event_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid app event once, with its day and the place that its address resolves to.

    Of events equal in all fields the one that arrived first stays.
    """
    return placed_events(events(spark, data_dir), read_table(spark, data_dir, "ip_info"))


def placed_events(app_events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct `app_events` with `day` (null outside the years 1 to 9999) and their address's place."""
    fields = [c for c in app_events.columns if c not in ("seq", "pt")]
    once = app_events.groupBy(*fields).agg(F.min(F.struct("seq", "pt")).alias("came")).select("came.*", *fields)
    in_calendar = (F.col("time") >= -62_135_596_800_000) & (F.col("time") < YEAR_10000_MS)
    places = lookup.select("ip", "country", "province", "city", "isp")
    dated = once.withColumn("day", F.when(in_calendar, utc_day(F.col("time"))))
    return dated.join(sized_broadcast(places), "ip", "left").select(*app_events.columns, "day", *places.columns[1:])
