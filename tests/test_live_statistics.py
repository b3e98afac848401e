"""Statistics jobs on a topic that grows while they run."""

from sensorium import live
from sensorium.plans import alarms, registry, streams
from sensorium.session import shuffle_partitions
from sensorium.sources import replay
from sensorium.sources.messages import read_message_files
from sensorium.streaming import jobs


def test_statistics_run_at_an_interval_stop_and_resume(spark, data_root, work_dir):
    base = f"{data_root}/sf0.001"
    records = replay.segmented(spark.read.parquet(f"{base}/plain_messages.parquet"), 2)
    known = registry.registry_table(spark, base).cache()
    replay.publish(records, f"{work_dir}/topic", 0, 0)
    stream = lambda: read_message_files(spark, f"{work_dir}/topic", 1)
    with shuffle_partitions(spark, 2):
        before = {q.id for q in spark.streams.active}
        jobs.light_statistics_job(stream(), known, f"{work_dir}/job", trigger="1 second")
        running = [q for q in spark.streams.active if q.id not in before]
        try:
            for query in running:
                query.processAllAvailable()
        finally:
            for query in running:
                query.stop()
        first = {r.key: r.value for r in jobs.light_statistics(spark, f"{work_dir}/job").collect()}
        replay.publish(records, f"{work_dir}/topic", 1, 1)
        resumed = {r.key: r.value for r in jobs.light_statistics_job(stream(), known, f"{work_dir}/job").collect()}
    expected = {r.key: r.value for r in streams.light_statistics_job(spark, base).collect()}
    assert len(running) == 2 and 0 < first["htstream:total:dp"] < expected["htstream:total:dp"]
    assert resumed == expected


def test_monitor_starts_from_the_command_line(spark, data_root, work_dir):
    base = f"{data_root}/sf0.001"
    spark.read.parquet(f"{base}/dn_messages.parquet").write.parquet(f"{work_dir}/topic")
    live.main(["monitor", f"{work_dir}/job", "--files", f"{work_dir}/topic", "--table", f"{base}/alarm_rules.parquet",
               "--trigger", "available"])
    assert jobs.monitor_messages(spark, f"{work_dir}/job").count() == alarms.detect_alarms(spark, base).count()


def test_statistics_start_from_the_command_line_with_a_stored_registry(spark, data_root, work_dir):
    base = f"{data_root}/sf0.001"
    registry.registry_sync(spark, base, f"{work_dir}/registry")
    spark.read.parquet(f"{base}/plain_messages.parquet").write.parquet(f"{work_dir}/topic")
    live.main(["light-statistics", f"{work_dir}/job", "--files", f"{work_dir}/topic", "--table", f"{work_dir}/registry",
               "--trigger", "available"])
    totals = {r.key: r.value for r in jobs.light_statistics(spark, f"{work_dir}/job").collect()}
    assert totals["htstream:total:dp"] == registry.plain_points(spark, base).count()
