"""Who uses the app and what goes together: active users per day, accounts of one person, related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.dates import utc_day
from tideline.functions.text import not_blank
from tideline.operators.components import connected_components
from tideline.operators.enrich import province_dim, sized_broadcast
from tideline.operators.launches import STARTUP, product_events
from tideline.operators.ranking import top_k
from tideline.plans.behaviour import YEAR_10000_MS
from tideline.plans.clickstream import events
from tideline.sources.tables import read_table

# Pairs of products that a task counts before they are shuffled, and products of one user that it pairs with all of that user's.
PAIRS_PER_TASK = 2_000_000
PRODUCTS_PER_SHARE = 1_000


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: events, launches, devices, users and new users, in all and by system, version, channel and province.

    Events are first summed to one row per device, user and set of values, so that only these
    are repeated for the five breakdowns.
    """
    fields = ("time", "event", "os", "version", "channel", "ip", "device", "uid", "nu")
    timed = events(spark, data_dir, fields).where(f"time > 0 and time < {YEAR_10000_MS}")
    new = (F.col("nu") == 1).alias("new")
    seen = timed.groupBy(utc_day(F.col("time")).alias("day"), "os", "version", "channel", "ip", "device", "uid", new).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event") == STARTUP).alias("launches")
    )
    placed = seen.join(sized_broadcast(province_dim(read_table(spark, data_dir, "ip_info"))), "ip", "left")
    names = ("os", "version", "channel", "province")
    every = F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"))
    split = F.inline(F.array(every, *[F.struct(F.lit(n).alias("dimension"), F.col(n).alias("value")) for n in names]))
    return placed.select("day", "events", "launches", "device", "uid", "new", split).groupBy("day", "dimension", "value").agg(
        F.sum("events").alias("events"),
        F.sum("launches").alias("launches"),
        F.count_distinct("device").alias("devices"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct(F.when(F.col("new"), F.col("uid"))).alias("new_users"),
    )


def person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user and device with its person: the smallest user that a chain of shared devices leads to.

    Each user is tied to the smallest user of each of its devices. That graph has the same groups
    as the one with devices, but fewer nodes and no device with very many edges.
    """
    logged = events(spark, data_dir, ("uid", "device")).select("uid", "device")
    pairs = logged.where(not_blank(F.col("uid")) & not_blank(F.col("device"))).distinct().checkpoint()
    owners = pairs.groupBy("device").agg(F.min("uid").alias("owner"))
    people = connected_components(pairs.join(owners, "device").select("uid", "owner"))
    ids = pairs.select(F.lit("user").alias("kind"), F.col("uid").alias("id"), F.col("uid").alias("owner")).distinct()
    ids = ids.union(owners.select(F.lit("device"), "device", "owner"))
    return ids.join(people, F.col("owner") == F.col("node"), "left").select("kind", "id", F.coalesce("root", "owner").alias("person"))


def related_products(spark: SparkSession, data_dir: str, k: int = 3, **limits) -> DataFrame:
    """For each product, the `k` others whose users are most alike (users of both by users of either).

    Products are numbered in the order of their names. Pairs are counted, compared and ranked by
    these numbers, and only the pairs that are kept get their names back. `limits` go to `common_users`.
    """
    used = product_events(events(spark, data_dir, ("uid", "product", "event"))).where("uid is not null and product.name is not null")
    uses = used.select("uid", "product.category", "product.name").distinct().checkpoint()
    users = uses.groupBy("category", "name").agg(F.count(F.lit(1)).alias("users")).orderBy("category", "name")
    products = users.withColumn("product", F.monotonically_increasing_id()).checkpoint()
    named = sized_broadcast(products.select("product", F.struct("category", "name").alias("names")))
    same = uses["category"].eqNullSafe(products["category"]) & (uses["name"] == products["name"])
    common = common_users(uses.join(sized_broadcast(products), same).select("uid", "product"), **limits)
    one, two = (sized_broadcast(products.select(F.col("product").alias(c), F.col("users").alias(f"{c}_users"))) for c in ("product", "other"))
    either = F.col("product_users") + F.col("other_users") - F.col("common")
    pairs = common.join(one, "product").join(two, "other").select("product", "other", "common", either.alias("either"))
    ways = [F.struct(F.col(a).alias("product"), F.col(b).alias("other"), "common", "either") for a, b in (("product", "other"), ("other", "product"))]
    # 25 decimal places tell any two shares of up to 10^12 users apart.
    exact = F.col("common").cast("decimal(24,12)") / F.col("either").cast("decimal(12,0)")
    ranked = top_k(pairs.select(F.inline(F.array(*ways))).withColumn("exact", exact), ["product"], [F.desc("exact"), F.col("other")], k)
    others = named.select(F.col("product").alias("other"), F.col("names").alias("other_names"))
    return ranked.join(named, "product").join(others, "other").select(
        "names.category", F.col("names.name").alias("product"), "rank", F.col("other_names.category").alias("other_category"),
        F.col("other_names.name").alias("other_product"), "common", (F.col("common") / F.col("either")).alias("similarity"),
    )


def common_users(uses: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, products_per_share: int = PRODUCTS_PER_SHARE) -> DataFrame:
    """How many users each two products have in `common` (`product` < `other`), from distinct rows of `uid` and `product`.

    A user's products make pairs in the square of their number. So there are as many tasks as the
    pairs need, and a user of very many products is dealt to several of them in shares.
    """
    of_user = F.count(F.lit(1)).over(Window.partitionBy("uid"))
    sized = uses.withColumn("n", of_user).withColumn("shares", F.ceil(F.col("n") / products_per_share)).checkpoint()
    tasks = int((sized.agg(F.sum("n")).first()[0] or 0) // (2 * pairs_per_task)) + 1
    one = sized.select("uid", F.pmod(F.xxhash64("product"), "shares").alias("share"), "product")
    two = sized.select("uid", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col("product").alias("other"))
    tasks = max(tasks, uses.sparkSession.sparkContext.defaultParallelism)
    one, two = (side.repartition(tasks, "uid", "share") for side in (one, two))
    return one.join(two, ["uid", "share"]).where("product < other").groupBy("product", "other").agg(F.count(F.lit(1)).alias("common"))
