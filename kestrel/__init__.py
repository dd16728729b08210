"""kestrel: event analytics on Spark.

Keyed running aggregates, time, session and count windows, late-data
handling, top-N rankings, deduplication, interval joins and reconciliation,
event-sequence detection, change-data materialisation and keyed sinks, each a
plain function from DataFrames to DataFrames built on Spark SQL and
Structured Streaming.
"""

__version__ = "0.1.0"
