"""Spark-native analytics for mobile top-up ("recharge") service logs.

The package turns landed JSON-lines service logs into reports about recharge
requests: failures per day and province, successful volume per minute, hour
and day, request latency, data-quality views of rejected and repeated lines,
and an idempotent serving table of the top failing provinces.

Layout:

* ``functions``  - column expressions (field schema, buckets, number and time
  parsing, text formats).  Pure ``pyspark.sql.functions``; no Python UDFs.
* ``sources``    - readers for the landed log, raw JSON-lines files, the
  province code list and the serving table.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks: decoding with
  reject reasons, request preparation, province lookup, aggregates, ranking,
  latency statistics, data-quality views and keyed merges.
* ``sinks``      - versioned serving table, DB-API upsert, text lines and the
  landing / quarantine writer.
* ``plans``      - the end-to-end batch jobs and their command line.
* ``streaming``  - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
