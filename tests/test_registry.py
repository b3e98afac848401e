import datetime
import json
import os

from sensorium.operators import registry as reg
from sensorium.operators import registry_store
from sensorium.sources.registry import read_registry, unreadable_documents

T1 = datetime.datetime(2026, 2, 1)
T2 = datetime.datetime(2026, 2, 8)


def _doc(entries):
    return json.dumps({"code": 0, "data": entries})


def _documents(spark):
    first = _doc([
        {"tenantId": 5, "dsn": "A", "metricName": "flow", "dn": "AAAAAQAAABAAAAAAAANqzg=="},
        {"tenantId": "5", "dsn": "A", "metricName": "temp", "dn": "AAAACgAAAAoAAAAAAAAACg=="},
        {"tenantId": 5, "dsn": None, "metricName": "flow", "dn": "AAAAAQAAABAAAAAAAANqzg=="},
        {"tenantId": 5, "dsn": "B", "dn": "AAAAAQAAABAAAAAAAANqzg=="},
        None,
    ])
    second = _doc([
        {"tenantId": 5, "dsn": "A", "metricName": "flow", "dn": "//////////7//////////Q=="},
        {"tenantId": 5, "dsn": "A", "metricName": "flow", "dn": "00000001000000100000000000036ACE"},
    ])
    return spark.createDataFrame([(1, T1, first), (2, T2, second), (3, T2, '{"code":0,"data":[{"tenantId":')],
                                 "load_id BIGINT, fetched_at TIMESTAMP, body STRING")


def test_read_and_upsert(spark):
    docs = _documents(spark)
    entries = read_registry(docs)
    assert entries.count() == 6
    assert [r.load_id for r in unreadable_documents(docs).collect()] == [3]
    table = {(r.tenant_id, r.dsn, r.metric): (r.dn, r.load_id, r.redis_key)
             for r in reg.upsert_registry(entries).collect()}
    assert table[("5", "A", "flow")] == ("00000001000000100000000000036ACE", 2, "ht:dn:tid:5:dsn:A:metric:flow")
    assert table[("5", "A", "temp")][0] == "AAAACgAAAAoAAAAAAAAACg=="
    assert len(table) == 2


def test_upsert_keeps_existing_keys(spark):
    docs = _documents(spark)
    first = reg.upsert_registry(read_registry(docs.filter("load_id = 1")))
    merged = reg.upsert_registry(read_registry(docs.filter("load_id = 2")), first)
    keys = {(r.dsn, r.metric): r.dn for r in merged.collect()}
    assert keys == {("A", "flow"): "00000001000000100000000000036ACE", ("A", "temp"): "AAAACgAAAAoAAAAAAAAACg=="}
    again = reg.upsert_registry(read_registry(docs.filter("load_id = 2")), merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_lookup_exact_keys(spark):
    registry = reg.upsert_registry(read_registry(_documents(spark)))
    samples = spark.createDataFrame(
        [(0, "5", "A", "flow"), (1, "5", "A ", "flow"), (2, "5", "a", "flow"), (3, None, "A", "flow"),
         (4, "5", "A", "Flow"), (5, "5", "A", "temp")], "pos INT, tenant_id STRING, dsn STRING, metric STRING")
    for bound in (None, 0):
        got = {r.pos: r.dn_b64 for r in reg.lookup_device_numbers(samples, registry, bound).collect()}
        assert got[0] == "00000001000000100000000000036ACE" and got[5] == "AAAACgAAAAoAAAAAAAAACg=="
        assert all(got[i] is None for i in (1, 2, 3, 4))


def test_responses_and_fetcher(spark):
    misses = spark.createDataFrame([("5", "X", "flow"), ("5", "Y", "flow"), ("5", "Z", "flow")],
                                   "tenant_id STRING, dsn STRING, metric STRING")
    responses = spark.createDataFrame([
        ("5", "X", "flow", 200, '{"code": 0, "data": {"dn": "AAAAAQAAABAAAAAAAANqzg=="}}', T1),
        ("5", "X", "flow", 503, "", T1),
        ("5", "Y", "flow", 200, '{"code": 0, "data": {"dn": "AAAAAQAAABAAAAAAAANqzg=="}}', T1),
        ("5", "Y", "flow", 200, '{"code":404,"data":null}', T2),
    ], "tenant_id STRING, dsn STRING, metric STRING, status INT, body STRING, fetched_at TIMESTAMP")
    got = {r.dsn: (r.dn, r.found) for r in reg.resolve_misses_from_responses(misses, responses).collect()}
    assert got == {"X": ("AAAAAQAAABAAAAAAAANqzg==", True), "Y": ("0", False), "Z": ("0", False)}

    answers = {"X": "AAAAAQAAABAAAAAAAANqzg=="}
    fetched = reg.resolve_misses_with(misses, lambda t, d, m: answers.get(d)).collect()
    assert {r.dsn: r.found for r in fetched} == {"X": True, "Y": False, "Z": False}
    entries = reg.found_entries(reg.resolve_misses_with(misses, lambda t, d, m: answers.get(d)), 9, T2)
    assert [r.dsn for r in entries.collect()] == ["X"]


def test_misses_written_back(spark, data_root, work_dir):
    import os

    from pyspark.sql import functions as F

    from sensorium.plans import registry as plan
    base = os.path.join(data_root, "sf0.01")
    resolved = plan.resolve_registry_misses(spark, base, work_dir)
    found = {(r.tenant_id, r.dsn, r.metric): r.dn for r in resolved.filter("found").collect()}
    updated = registry_store.read_store(spark, f"{work_dir}/registry")
    assert updated.filter(F.col("dn") == "0").count() == 0
    stored = {(r.tenant_id, r.dsn, r.metric): r.dn for r in updated.collect()}
    assert all(stored[k] == v for k, v in found.items())
    assert len(stored) == plan.upsert_registry(spark, base).count() + len(found)


def test_rejects_keep_the_keys_to_look_up(spark, data_root, work_dir):
    import os

    from sensorium.plans import registry as plan
    from sensorium.operators.registry import registry_misses
    base = os.path.join(data_root, "sf0.001")
    returned = plan.split_plain_rejects(spark, base, work_dir).count()
    stored = spark.read.parquet(f"{work_dir}/rejects")
    assert stored.count() == returned
    keys = {tuple(r) for r in stored.where("reason = 'unresolved'").dropna(subset=["tenant_id", "dsn", "metric"])
            .select("tenant_id", "dsn", "metric").collect()}
    misses = registry_misses(plan.lookup_device_numbers(spark, base)).select("tenant_id", "dsn", "metric")
    assert keys == {tuple(r) for r in misses.collect()} != set()


def test_registry_sync_merges_into_the_existing_table(spark, data_root, work_dir):
    import os

    from sensorium.plans import registry as plan
    base = os.path.join(data_root, "sf0.01")
    # A made-up older entry that the documents never mention must survive the merge.
    old = spark.createDataFrame([("9", "OLD", "flow", "AAAAAQAAABAAAAAAAANqzg==", 0, datetime.datetime(2020, 1, 1), 0)], ENTRY_SCHEMA)
    registry_store.load_entries(old, work_dir)
    expected = {(r.tenant_id, r.dsn, r.metric): r.dn for r in reg.upsert_registry(plan.registry_entries(spark, base)).collect()}
    for _ in range(2):  # a repeated load changes nothing
        merged = plan.registry_sync(spark, base, work_dir).collect()
        assert {(r.tenant_id, r.dsn, r.metric): r.dn for r in merged} == {**expected, ("9", "OLD", "flow"): "AAAAAQAAABAAAAAAAANqzg=="}
        assert len(merged) == len(expected) + 1


ENTRY_SCHEMA = "tenant_id STRING, dsn STRING, metric STRING, dn STRING, load_id BIGINT, fetched_at TIMESTAMP, position INT"


def test_a_load_rewrites_only_the_buckets_it_touches(spark, work_dir):
    """Made-up entries: one new key replaces one bucket, and a failed or overtaken load shows nothing."""
    entry = lambda serial, dn, load: (("5", serial, "flow", dn, load, T1, 0))
    many = spark.createDataFrame([entry(f"S{i}", "A", 1) for i in range(200)], ENTRY_SCHEMA)
    assert registry_store.read_store(spark, work_dir).count() == 0
    assert registry_store.load_entries(many, work_dir, buckets=8).count() == 200
    before = registry_store.bucket_folders(spark, work_dir)
    one = spark.createDataFrame([entry("NEW", "B", 2), entry("NEW", "C", 3), ("5", None, "flow", "D", 4, T1, 0)], ENTRY_SCHEMA)
    after = {r.dsn: r.dn for r in registry_store.load_entries(one, work_dir).collect()}
    assert after == {**{f"S{i}": "A" for i in range(200)}, "NEW": "C"}
    changed = {b for b, place in registry_store.bucket_folders(spark, work_dir).items() if before.get(b) != place}
    assert len(before) == 8 and len(changed) == 1
    # The folder of a version list that was never completed.
    os.makedirs(f"{work_dir}/versions/version=3")
    assert registry_store.read_store(spark, work_dir).count() == 201
    assert registry_store.load_entries(spark.createDataFrame([entry("S1", "Z", 5)], ENTRY_SCHEMA), work_dir).where("dn = 'Z'").count() == 1
    assert registry_store.load_entries(many.limit(0), work_dir).count() == 201
