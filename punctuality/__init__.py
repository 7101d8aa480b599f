"""Airline punctuality analytics on Apache Spark.

The package turns a raw flight feed and daily weather readings into cleaned
staging tables, a same-day departure/arrival fact table, monthly reports,
key-value metrics and a delay classifier. Every step is a DataFrame function
so that Catalyst plans, prunes and pushes down the whole flow.

Subpackages:
    functions  -- column expressions (delay buckets, codes, calendar, clocks)
    sources    -- readers, stage writers, warehouse tables, key-value sinks
    operators  -- DataFrame -> DataFrame building blocks
    plans      -- jobs that read a folder of tables and return a result
    streaming  -- Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
