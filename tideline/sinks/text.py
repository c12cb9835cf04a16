"""Text and topic sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row, spread over the tasks' files, no header."""
    lines.select(col).write.mode(mode).text(path)


def publish_topic(messages: DataFrame, bootstrap: str, fixed_partition: bool = False, options: dict | None = None) -> None:
    """Publish (topic, key, value) rows to a message queue; the queue picks the partition by key.

    With `fixed_partition` the rows' `partition` column is sent too. A retried task may
    publish its messages again (at-least-once delivery).
    """
    cols = ["topic", "key", "value"] + (["partition"] if fixed_partition else [])
    w = messages.select(*cols).write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
