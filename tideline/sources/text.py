"""Text-file sources, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def text_scan(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files at `path` (column `value`), nothing trimmed."""
    return spark.read.option("lineSep", line_sep).text(path)


def text_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, line_sep: str = "\n") -> DataFrame:
    """Stream of the lines of text files landing in folder `path` (column `value`).

    Run it with `trigger(availableNow=True)` to read the files present at start and stop,
    or with a processing-time trigger to follow new files; `max_files_per_trigger` bounds
    each micro-batch. The checkpoint records the files read, so a restart skips them.
    """
    reader = spark.readStream.option("lineSep", line_sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)
