"""streamlens: sensor telemetry, app-log cleaning and word counts on Spark.

The library is a set of plain DataFrame-to-DataFrame functions. The same
functions serve batch tables and Structured Streaming micro-batches; the
order-dependent ones (running sums, count windows, watermarks) have a
two-level prefix-scan form for tables and a keyed-state form for streams.

Subpackages:

- ``functions``: column expressions (strict number parsing, text rendering).
- ``sources``: landed topics, text folders.
- ``operators``: sensor readings, event-time windows, ordered scans, app logs,
  words.
- ``sinks``: payloads and writers for topics, key-value hashes and search
  indexes.
- ``streaming``: topic replay, keyed state and watermark state for streams.
- ``plans``: the whole jobs, from source to sinks.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
