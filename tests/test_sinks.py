"""Tables written batch by batch stay small and right over many batches."""

from sensorium.streaming import sinks

KEYS = (["key"], "key STRING")


def test_many_batches_are_folded_and_the_newest_can_be_replaced(spark, work_dir):
    folder, expected = f"{work_dir}/deltas", {}
    write = lambda batch, every=5: sinks.write_folding(
        spark.createDataFrame([(f"k{batch % 3}", batch)], "key STRING, n LONG"), folder, batch, "key STRING, n BIGINT",
        lambda rows: sinks.sum_counts(rows, ["key"]), every)
    read = lambda: {r["key"]: r["n"] for r in sinks.counter_totals(spark, folder, *KEYS).collect()}
    for batch in range(23):
        write(batch)
        if batch % 7 == 0 or batch in (5, 10, 20):
            write(batch)  # a batch that runs again after a restart
        expected[f"k{batch % 3}"] = expected.get(f"k{batch % 3}", 0) + batch
        if batch in (4, 5, 6, 22):
            assert read() == expected
    assert len(sinks.read_batches(spark, folder, "key STRING, n BIGINT").inputFiles()) < 23 / 2


def test_an_unfinished_base_is_not_read(spark, work_dir):
    folder = f"{work_dir}/deltas"
    rows = lambda n: spark.createDataFrame([("a", n)], "key STRING, n LONG")
    sinks.write_deltas(rows(1), folder, 0, *KEYS)
    rows(100).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}-folded/upto=0")
    assert sinks.counter_totals(spark, folder, *KEYS).first()["n"] == 1


def test_current_values_survive_folding(spark, work_dir):
    schema, folder = "key STRING, value BIGINT", f"{work_dir}/values"
    for batch in range(7):
        fold = lambda rows: sinks.latest_rows(rows, ["key"], schema, [])
        sinks.write_folding(spark.createDataFrame([("a" if batch < 2 else "b", batch)], schema), folder, batch, schema, fold, 3)
    assert {tuple(r) for r in sinks.latest_values(spark, folder, ["key"], schema, []).collect()} == {("a", 1), ("b", 6)}
