"""Clickstream jobs that publish: read newly landed lines, then write a dated hash or ranked lists.

`python -m tideline JOB --input FOLDER --store FOLDER` runs one of them. Word counts over topic
records are published alike.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tideline.functions.access_json import access_json
from tideline.operators import launches as L
from tideline.operators.enrich import launches_by_province
from tideline.plans import clickstream as C
from tideline.plans import words as W
from tideline.sinks.hashes import HashTable
from tideline.sinks.text import write_lines
from tideline.streaming.events import add_landed_lines, stored_events

log = logging.getLogger("tideline")

LAUNCH_COUNTS = {
    "startups-by-os": (["os"], C.os_hash),
    "startups-by-version": (["version"], C.version_hash),
    "startups-by-province": (["province"], C.province_hash),
    "startups-by-province-channel": (["province", "channel"], C.province_channel_hash),
}
JOBS = (*LAUNCH_COUNTS, "new-devices", "top-products", "export-events")


def launch_hash(job: str, events: DataFrame, run_date: date, lookup: DataFrame | None = None) -> DataFrame:
    """Hash rows of one of the `LAUNCH_COUNTS`; those by province need the address lookup table."""
    dims, to_hash = LAUNCH_COUNTS[job]
    if dims[0] != "province":
        return to_hash(L.count_by(L.startup_events(events), [*dims, "nu"]), run_date)
    if lookup is None:
        raise ValueError(f"{job} needs a lookup table of addresses")
    return to_hash(launches_by_province(L.startup_events(events, require_ip=True), lookup, [*dims[1:], "nu"]), run_date)


def unregistered_devices(events: DataFrame, registry: str) -> DataFrame:
    """First launches of the (os, device) pairs that the table at `registry` does not hold yet."""
    firsts = L.first_rows(L.startup_events(events), ["os", "device"])
    try:
        known = events.sparkSession.read.parquet(registry).select("os", "device")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return firsts
    same = firsts["os"].eqNullSafe(known["os"]) & firsts["device"].eqNullSafe(known["device"])
    return firsts.join(known, same, "left_anti")


def publish(
    spark: SparkSession,
    job: str,
    location: str,
    store: str,
    run_date: date,
    lookup: DataFrame | None = None,
    write_hash: Callable[[DataFrame], None] | None = None,
) -> None:
    """Add the lines landed in `location` to `store`, run `job` over all stored events, write its result.

    Hashes go to `write_hash`, or to the table `hashes` of the store; fields are set to absolute
    values, so a rerun changes nothing. New devices are remembered after they are published: a
    run that fails in between publishes them again. Ranked lists go to a new folder of text files.
    """
    counts = add_landed_lines(spark, location, store)
    log.info("%(read)d new lines: %(kept)d events kept, %(rejected)d lines rejected", counts)
    events = stored_events(spark, store)
    write_hash = write_hash or HashTable(f"{store}/hashes").write
    if job == "top-products":
        path = f"{store}/top-products/{uuid.uuid4().hex}"
        write_lines(C.ranked_list_lines(C.rank_products(C.count_product_windows(C.products_with_lateness(events)))), path)
        log.info("ranked lists written to %s", path)
    elif job == "export-events":
        path = f"{store}/exported-events/{uuid.uuid4().hex}"
        write_lines(events.select(access_json().alias("line")), path)
        log.info("events written as JSON lines to %s", path)
    elif job == "new-devices":
        found = unregistered_devices(events, f"{store}/devices").checkpoint()
        write_hash(C.device_registry(found, run_date))
        found.write.mode("append").parquet(f"{store}/devices")
    else:
        write_hash(launch_hash(job, events, run_date, lookup))


def publish_word_counts(records: DataFrame, store: str, write_hash: Callable[[DataFrame], None] | None = None) -> None:
    """Count the comma-separated words of topic records (`partition`, `offset`, `value`) and write the totals.

    All words go to the hash `word-count`. Those that aren't blank are also written as text
    lines `(word,count)`, and whole messages likewise, to a new folder each.
    """
    (write_hash or HashTable(f"{store}/hashes").write)(W.word_hash(records))
    for name, counts in (("words", W.count_words(records)), ("messages", W.count_messages(records).withColumnRenamed("value", "word"))):
        path = f"{store}/{name}/{uuid.uuid4().hex}"
        write_lines(W.word_lines(counts), path)
        log.info("totals of %s written to %s", name, path)
