"""Behaviours chosen where the natural reading of the statistics is ambiguous."""

import datetime
import json

from pyspark.sql import functions as F

from sensorium.functions.keys import statistic_key
from sensorium.operators import activity, envelopes as env, plain, stats
from sensorium.operators.keys import render_keys, usage_statistics
from sensorium.operators.registry import upsert_registry
from sensorium.sources.messages import read_message_files
from sensorium.sources.registry import read_registry
from sensorium.streaming import jobs
from tests.conftest import messages_frame

DAY1 = 1504572139154   # 2017-09-05 UTC
DAY2 = 1504772139154   # 2017-09-07 UTC


def _points(spark, rows):
    return spark.createDataFrame(rows, "tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING, ts_ms BIGINT")


def test_days_are_calendar_days_not_milliseconds(spark):
    p = _points(spark, [("1", 1, 1, "A", DAY1), ("1", 1, 1, "A", DAY1 + 1000), ("1", 2, 2, "B", DAY2)])
    got = {(r.tenant_id, r.day): r.n for r in stats.points_by_tenant_day(p).collect()}
    assert got == {("1", "2017-09-05"): 2, ("1", "2017-09-07"): 1}


def test_distinct_counts_are_exact_not_point_counts(spark):
    p = _points(spark, [("1", 1, 1, "A", DAY1)] * 5 + [("1", 2, 2, "B", DAY1)])
    assert stats.distinct_things_by_tenant_day(p).first().n == 2
    assert stats.distinct_dns(p).first().n == 2


def test_component_distincts_are_keyed_by_tenant(spark):
    p = _points(spark, [("7", 1, 100, "A", DAY1), ("7", 1, 101, "B", DAY1)])
    keys = {r.key: r.value for r in render_keys(usage_statistics(p)).collect()}
    assert keys["htstream:unique:compid:tenantid:7:date:2017-09-05"] == 2
    assert not any(k.startswith("htstream:unique:compid:tenantid:100") for k in keys)


def test_tenant_counter_key_keeps_its_spelling(spark):
    key = spark.range(1).select(statistic_key("points_by_tenant", tenant=F.lit("3"))).first()[0]
    assert key == "htstream:total:dp:tenanid:3"


def test_interval_distincts_count_real_device_numbers_and_things(spark):
    t = datetime.datetime(2026, 2, 2, 0, 0, 1)
    p = spark.createDataFrame([(t, "1", 1, "A"), (t, "1", 1, "B"), (t, "1", 2, "C")],
                              "arrival_time TIMESTAMP, tenant_id STRING, thing_id INT, dn STRING")
    assert activity.batch_distinct_dns(p).first().distinct_dns == 3
    assert activity.batch_distinct_things(p).first().distinct_things == 2


def test_plain_samples_are_resolved_through_the_registry(spark):
    docs = spark.createDataFrame([(1, datetime.datetime(2026, 1, 1), json.dumps({"code": 0, "data": [
        {"tenantId": 5, "dsn": "S", "metricName": "flow", "dn": "AAAAAQAAABAAAAAAAANqzg=="}]}))],
        "load_id BIGINT, fetched_at TIMESTAMP, body STRING")
    registry = upsert_registry(read_registry(docs))
    # Made-up plain messages: one sample resolvable, one with an unknown metric.
    messages = messages_frame(spark, [json.dumps({"ts": 5, "tid": "5", "dsn": "S", "data": [
        {"k": "flow", "v": "1"}, {"k": "other", "v": "2"}]})])
    classified = plain.classify_plain_samples(plain.parse_envelopes(messages), registry)
    got = {r.pos: (r.reason, r.dn) for r in classified.collect()}
    assert got == {0: (None, "00000001000000100000000000036ACE"), 1: ("unresolved", None)}


def test_sample_time_falls_back_to_the_envelope(spark):
    e = env.parse_dn_envelopes(messages_frame(spark, [json.dumps({"ts": 77, "data": [
        {"k": "a", "dn": "00000001000000100000000000036ACE"}, {"k": "b", "ts": 0, "dn": "00000001000000100000000000036ACE"}]})]))
    assert sorted(r.ts_ms for r in env.flatten_dn_points(e).collect()) == [0, 77]
    assert sorted(r.ts_ms for r in env.flatten_dn_points(e, ts_fallback=False).collect()) == [0, 0]


def test_a_bad_device_number_rejects_only_its_sample(spark):
    e = env.parse_dn_envelopes(messages_frame(spark, [json.dumps({"tid": 1, "data": [
        {"k": "a", "dn": "ZZ000001000000100000000000036ACE"}, {"k": "b", "dn": "00000001000000100000000000036ACE"},
        {"k": "c", "dn": ""}]})]))
    assert [r.pos for r in env.flatten_dn_points(e).collect()] == [1]
    assert sorted((r.pos, r.reason) for r in env.split_rejects(e).collect()) == [(0, "bad_dn"), (2, "no_dn")]


def test_malformed_json_becomes_a_reject(spark):
    e = env.parse_dn_envelopes(messages_frame(spark, ['{"tid": 1, "data": [', "not json"]))
    assert [(r.reason, r.raw) for r in env.split_rejects(e).orderBy("kafka_offset").collect()] == [
        ("bad_json", '{"tid": 1, "data": ['), ("bad_json", "not json")]


def test_idle_tenants_report_zero_in_the_snapshot(spark):
    base = datetime.datetime(2026, 2, 2)
    p = spark.createDataFrame([(base, "idle", 1, 1), (base + datetime.timedelta(seconds=100), "busy", 2, 2)],
                              "arrival_time TIMESTAMP, tenant_id STRING, thing_id INT, component_id BIGINT")
    snap = {r.tenant_id: r.active_things for r in
            activity.gauge_snapshot(p, base + datetime.timedelta(seconds=105)).collect()}
    assert snap == {"idle": 0, "busy": 1}


def test_late_points_count_towards_their_own_day(spark, work_dir):
    late = json.dumps({"tid": 1, "data": [{"k": "a", "ts": DAY1, "dn": "00000001000000100000000000036ACE"}]})
    now = json.dumps({"tid": 1, "data": [{"k": "a", "ts": DAY2, "dn": "00000001000000100000000000036ACE"}]})
    for i, value in enumerate([now, late]):
        frame = messages_frame(spark, [value], start_us=1_770_000_000_000_000 + i * 10_000_000)
        (frame.withColumn("kafka_offset", F.lit(i).cast("bigint")).withColumnRenamed("key", "msg_key")
         .coalesce(1).write.mode("append").parquet(f"{work_dir}/topic"))
    counts = jobs.running_counts(read_message_files(spark, f"{work_dir}/topic", 1), work_dir)
    got = {r.day: r.n for r in counts.filter(F.col("stat") == "day").collect()}
    assert got == {"2017-09-05": 1, "2017-09-07": 1}


def test_last_seen_differs_from_distinct_by_day(spark):
    p = _points(spark, [("1", 1, 1, "A", DAY1), ("1", 1, 1, "A", DAY2), ("1", 2, 2, "B", DAY1)])
    distinct = {r.day: r.n for r in stats.distinct_things_by_day(p).collect()}
    last = {r.day: r.n for r in stats.last_seen_things_by_day(p).collect()}
    assert distinct == {"2017-09-05": 2, "2017-09-07": 1}
    assert last == {"2017-09-05": 1, "2017-09-07": 1}


def test_days_follow_the_requested_time_zone(spark):
    p = _points(spark, [("1", 1, 1, "A", 1504803314145)])
    assert stats.points_by_day(p).first().day == "2017-09-07"
    assert stats.points_by_day(p, "Asia/Shanghai").first().day == "2017-09-08"
