"""Idempotent per-batch tables: counters, gauges and member sets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing
    whatever an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def write_batch_by(df: DataFrame, folder: str, batch_id: int, partition_col: str) -> None:
    """Write one micro-batch's rows partitioned by ``partition_col`` and the
    batch id; a replay of the batch overwrites exactly its own partitions.
    Readers filtering on ``partition_col`` list only the folders they need."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col, "batch_id").parquet(folder))


def last_numbered(spark: SparkSession, pattern: str) -> int | None:
    """The greatest number in place of ``=*`` among the paths that exist; ``/_SUCCESS`` at the end finds complete tables only."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = (f.getPath().getParent() if pattern.endswith("/_SUCCESS") else f.getPath() for f in found or ())
    return max((int(folder.getName().partition("=")[2]) for folder in folders), default=None)


def _last_folded(spark: SparkSession, folder: str) -> int | None:
    """The last batch in the newest complete base table of ``folder``."""
    return last_numbered(spark, f"{folder}-folded/upto=*/_SUCCESS")


def _unfolded(folder: str, last_folded: int | None) -> str:
    """Where batches after ``last_folded`` lie."""
    return folder if last_folded is None else f"{folder}-since-{last_folded + 1}"


def write_folding(df: DataFrame, folder: str, batch_id: int, schema: str, fold: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                  every: int = 100) -> None:
    """Like :func:`write_batch`, but every so many batches all earlier ones become one base table.

    ``fold`` reduces their rows (of the given ``schema``), for example to sums.  The
    newest batch is never in the base, so it can still be replaced.  A base counts
    from the moment it is complete; folders of batches in it are no longer read and
    may be removed.
    """
    spark = df.sparkSession
    last = _last_folded(spark, folder)
    if batch_id >= every + (0 if last is None else last + 1):
        rows = fold(read_batches(spark, folder, schema))
        upto = F.lit(batch_id - 1).cast("bigint").alias("batch_id")
        names = [c.strip().split(" ")[0] for c in schema.split(",")]
        last = batch_id - 1
        rows.select(*names, upto).write.mode("overwrite").parquet(f"{folder}-folded/upto={last}")
    write_batch(df, _unfolded(folder, last), batch_id)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batches written to ``folder`` (with their ``batch_id``), or an
    empty frame when nothing was written yet.  Rows of folded batches have the
    id of the last of them."""
    last = _last_folded(spark, folder)
    try:
        rows = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(_unfolded(folder, last))
    except AnalysisException:
        rows = spark.createDataFrame([], f"{schema}, batch_id BIGINT")
    if last is None:
        return rows
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{folder}-folded/upto={last}").unionByName(rows)


def sum_counts(deltas: DataFrame, keys: list[str]) -> DataFrame:
    return deltas.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


def write_deltas(df: DataFrame, folder: str, batch_id: int, keys: list[str], key_schema: str) -> None:
    """Write one batch's counter deltas ``(keys..., n)``; older batches are folded into totals."""
    write_folding(df, folder, batch_id, f"{key_schema}, n BIGINT", lambda rows: sum_counts(rows, keys))


def counter_totals(spark: SparkSession, folder: str, keys: list[str], key_schema: str) -> DataFrame:
    """Totals of per-batch counter deltas ``(keys..., n)``."""
    return sum_counts(read_batches(spark, folder, f"{key_schema}, n BIGINT"), keys)


def latest_rows(rows: DataFrame, keys: list[str], schema: str, order: list[str]) -> DataFrame:
    """Per key, the row written last (greatest ``order`` columns, then batch id)."""
    value_cols = [c.strip().split(" ")[0] for c in schema.split(",") if c.strip().split(" ")[0] not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order, "batch_id")).alias("v")
    return rows.groupBy(*keys).agg(latest).select(*keys, "v.*")


def write_latest(df: DataFrame, folder: str, batch_id: int, keys: list[str], schema: str, order: list[str]) -> None:
    """Write one batch's current values; of older batches, only each key's last row is kept."""
    write_folding(df, folder, batch_id, schema, lambda rows: latest_rows(rows, keys, schema, order))


def latest_values(spark: SparkSession, folder: str, keys: list[str], schema: str, order: list[str]) -> DataFrame:
    """Per key, the row written last to ``folder``."""
    return latest_rows(read_batches(spark, folder, schema), keys, schema, order)


def export_to_store(rows: DataFrame, make_client, command: str = "set", batch_size: int = 500) -> None:
    """Export ``key, value`` rows to an external key-value store.

    ``make_client()`` is called once per partition on the executors and must
    return an object with a ``pipeline(commands)`` method taking a list of
    ``(command, key, value)`` tuples (``command`` is ``"set"`` for absolute
    values such as totals and gauges, ``"sadd"`` for set members) and an
    optional ``close()``.  Rows go out in batches of ``batch_size``; a
    retried task re-sends the same absolute values, so exports of totals are
    idempotent.
    """
    def send(partition):
        client = make_client()
        try:
            pending = []
            for row in partition:
                pending.append((command, row["key"], row["value"]))
                if len(pending) >= batch_size:
                    client.pipeline(pending)
                    pending = []
            if pending:
                client.pipeline(pending)
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    rows.select("key", "value").foreachPartition(send)
