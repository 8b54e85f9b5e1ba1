"""Token-usage analytics over LLM coding-session logs, built on Spark DataFrames.

The package turns raw JSONL session logs (or a collector's table of turns) into
usage reports, per-session and per-day series, cache-miss diagnostics and
threshold-based advice.  Every operator is a ``DataFrame -> DataFrame`` function
made of built-in Spark expressions, so Catalyst can prune columns, push filters
into the scan and plan partial aggregation before each shuffle.

Layout:

* ``tokenlake.functions`` - column expressions: counter and identity extraction,
  ISO-8601 parsing, turn sizes, cache-miss flag, rounding helpers.
* ``tokenlake.sources`` - readers for the log lake (file listing + lines, or a
  tree of ``*.jsonl`` files) and for the collector's turn table.
* ``tokenlake.operators`` - turn-, session-, file-, day- and account-level
  operators, the usage report and its advice rules, diagnostics, approximate
  aggregates and data validation.
* ``tokenlake.plans`` - end-to-end jobs: ingest, incremental refresh, the report,
  series and advice jobs.
* ``tokenlake.streaming`` - Structured Streaming versions of the daily series,
  session alerts, usage blocks and ingest.
"""

__version__ = "0.1.0"
