"""Ranges of parallel database reads, without a database."""

from tideline.sources.jdbc import bounds_sql, range_options


def test_ranges_cover_the_ids():
    assert bounds_sql("orders", "id") == "SELECT min(id) AS lo, max(id) AS hi FROM orders"
    options = range_options("id", 3, 90, 4)
    assert (options["lowerBound"], options["upperBound"], options["numPartitions"]) == ("3", "91", "4")


def test_an_empty_table_is_read_by_one_task():
    assert range_options("id", None, None, 4) == {} == range_options("id", 5, 4, 4)
