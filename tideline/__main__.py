"""Run a publishing job: `python -m tideline JOB --input FOLDER --store FOLDER`."""

from __future__ import annotations

import argparse
import logging
from datetime import date
from functools import partial

from tideline.plans.publish import JOBS, publish, publish_word_counts
from tideline.session import build_session
from tideline.sinks.hashes import redis_client_factory, write_hash_partitions


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tideline", description="Publish clickstream results.")
    parser.add_argument("job", choices=(*JOBS, "word-count"))
    parser.add_argument("--input", required=True, help="folder where Parquet files of access lines (seq, pt, line) land; for word-count, of topic records")
    parser.add_argument("--store", required=True, help="shared folder that keeps events, rejected lines, devices and results")
    parser.add_argument("--date", type=date.fromisoformat, default=date.today(), help="run date in the hash name (default: today)")
    parser.add_argument("--lookup", help="Parquet table of addresses and provinces, for the province jobs")
    parser.add_argument("--redis", help="host of a key-value server for hashes (default: a table in the store)")
    given = parser.parse_args(args)
    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    lookup = spark.read.parquet(given.lookup) if given.lookup else None
    write_hash = partial(write_hash_partitions, client_factory=redis_client_factory(given.redis)) if given.redis else None
    if given.job == "word-count":
        publish_word_counts(spark.read.parquet(given.input), given.store, write_hash)
        return
    publish(spark, given.job, given.input, given.store, given.date, lookup, write_hash)


if __name__ == "__main__":
    main()
