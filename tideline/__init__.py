"""tideline: event analytics over tables and streams, written as Spark DataFrame transforms.

The library cleans JSON and delimited logs, counts app launches by operating system,
version, region and channel, detects first-seen devices, enriches events by IP address,
ranks top items in sliding windows, computes running, tumbling, sliding and session
aggregates with per-record lateness, and publishes results to key-value, relational,
text and message-queue sinks.

Layout:
  functions/  column expressions (tokenising, blank tests, JSON typing, date keys)
  operators/  DataFrame -> DataFrame transforms (parsing, counting, windows, ranking, scans)
  sources/    readers (tables, text files, topics, JDBC, CSV lines)
  sinks/      writers (key-value hashes, text, JDBC merge, topics)
  plans/      the batch jobs, composed from operators, each callable as (spark, data_dir)
  streaming/  Structured Streaming forms of the jobs, with checkpoints
"""

__version__ = "0.1.0"
