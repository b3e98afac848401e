"""Checkpointed streaming jobs.

Sinks write each micro-batch's output under ``batch_id=<id>`` and overwrite
it when a batch is replayed after a failure, so writes are idempotent per
batch; totals are read back as sums or latest values.  Exact distinct counts
keep their members in Spark's state store (RocksDB) through a streaming
aggregation, checkpointed with the offsets.
"""
