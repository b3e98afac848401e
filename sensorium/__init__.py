"""Industrial telemetry on Spark.

Gateways send JSON envelopes of sensor samples; this package turns them into a
table of points identified by 16-byte device numbers, computes usage counters,
exact and approximate distinct counts and sliding-window activity gauges, and
evaluates threshold alarm rules.  Every transform is a DataFrame -> DataFrame
function built from Spark's own expressions, so the same code serves batch
tables and Structured Streaming.

Layout:

* ``sources``    readers for message topics, point logs, registry documents, rules
* ``functions``  column expressions: device numbers, days, numeric values, keys
* ``operators``  table transforms: parsing, flattening, statistics, windows, alarms
* ``streaming``  checkpointed streaming jobs and idempotent batch-id sinks
* ``plans``      ready-made jobs taking ``(spark, base_dir)`` over stored tables
"""

__all__ = ["session"]
