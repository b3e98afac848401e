from pyspark.sql import functions as F

from sensorium.operators import envelopes as env
from tests.conftest import messages_frame

# Made-up DN envelopes covering the documented faults.
GOOD = ('{"tid": 9, "did": 16, "ts": 1504774577346, "data": ['
        '{"k": "flow",  "v": "1.005", "ts": 1504774578000, "dn": "00000001000000100000000000036ACE"},'
        '{"k": "flow",  "v": "2",     "ts": 1504774579000, "dn": "0"},'
        '{"k": "flow",  "v": "3",     "ts": 1504774580000, "dn": "ABC"},'
        '{"k": "state", "v": "open",  "dn": "00000001000000100000000000036acf"}]}')
ODD = [
    GOOD,
    '{"tid": 9, "ts": 1, "data": [{"k": "a", "v": "1", "dn": "00000001',   # truncated
    "",
    None,
    "{}",
    '{"tid": 9, "data": null}',
    '{"tid": 9, "data": []}',
    '{"tid": "12", "ts": "1504774577346", "data": [null, {"k": "b", "v": 7.5, "dn": "00000001000000100000000000036ACE"}]}',
    '{"tid": 9, "data": [{"k": "c", "v": null}]}',
    '{"tid": 9, "data": [{"k": "d", "v": "1", "ts": 999999999999999999, "dn": "00000001000000100000000000036ACE"}]}',
    '  {"tid": 9, "ts": 5, "data": [{"k": "e", "v": "1", "dn": "00000001000000100000000000036ACE"}]}\n',
    '{"tid": 9} trailing',
    '[{"tid": 9}]',
    '{"tid": 9.5, "data": [{"k": "f", "v": "1", "ts": 0, "dn": "00000001000000100000000000036ACE"}]}',
]


def test_fixture_envelope(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, [GOOD]))
    points = env.flatten_dn_points(envelopes).orderBy("pos").collect()
    assert [(p.pos, p.tenant_id, p.thing_id, p.component_id, p.ts_ms, p.metric) for p in points] == [
        (0, "9", 16, 223950, 1504774578000, "flow"),
        (3, "9", 16, 223951, 1504774577346, "state"),
    ]
    rejects = env.split_rejects(envelopes).orderBy("pos").collect()
    assert [(r.pos, r.reason) for r in rejects] == [(1, "no_dn"), (2, "bad_dn")]


def test_odd_messages(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, ODD)).cache()
    parsed = {r.kafka_offset: r.parsed for r in envelopes.select("kafka_offset", "parsed").collect()}
    assert [o for o, p in sorted(parsed.items()) if not p] == [1, 2, 3, 11, 12]
    quoted = envelopes.filter(F.col("kafka_offset") == 7).first()
    assert (quoted.tid, quoted.ts) == (12, 1504774577346)
    assert quoted.data[0] is None and quoted.data[1].v == "7.5"
    assert envelopes.filter(F.col("kafka_offset") == 13).first().tid is None

    points = env.flatten_dn_points(envelopes)
    rejects = env.split_rejects(envelopes)
    got = {(r.kafka_offset, r.pos): r.reason for r in rejects.collect()}
    assert got[(1, None)] == "bad_json" and got[(3, None)] == "bad_json"
    assert got[(7, 0)] == "null_sample"
    assert got[(8, 0)] == "no_dn"
    assert got[(9, 0)] == "bad_ts"
    by_key = {(p.kafka_offset, p.pos): p for p in points.collect()}
    assert by_key[(7, 1)].tenant_id == "12" and by_key[(7, 1)].ts_ms == 1504774577346
    assert by_key[(10, 0)].ts_ms == 5
    assert by_key[(13, 0)].tenant_id == "0" and by_key[(13, 0)].ts_ms == 0


def test_every_element_is_a_point_or_a_reject(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, ODD))
    elements = envelopes.select(F.sum(F.coalesce(F.size("data"), F.lit(0)))).first()[0]
    bad_json = envelopes.filter(~F.col("parsed")).count()
    points = env.flatten_dn_points(envelopes).count()
    rejects = env.split_rejects(envelopes).count()
    assert points + rejects == elements + bad_json


def test_resolve_timestamps_fallback(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, [
        '{"ts": 50, "data": [{"ts": 0}, {"k": "x"}]}', '{"data": [{"k": "y"}]}']))
    on = {(r.kafka_offset, r.pos): (r.ts_ms, r.from_sample) for r in env.resolve_timestamps(envelopes).collect()}
    off = {(r.kafka_offset, r.pos): r.ts_ms for r in env.resolve_timestamps(envelopes, fallback=False).collect()}
    assert on == {(0, 0): (0, True), (0, 1): (50, False), (1, 0): (0, False)}
    assert off == {(0, 0): 0, (0, 1): 0, (1, 0): 0}


def test_filter_identified(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, [GOOD, ODD[8]]))
    rows = env.filter_identified(envelopes).orderBy("kafka_offset", "pos").collect()
    assert [(r.pos, r.dn_text) for r in rows] == [
        (0, "00000001000000100000000000036ACE"), (2, "ABC"), (3, "00000001000000100000000000036acf")]


def test_reject_reasons_are_the_documented_ones(spark):
    envelopes = env.parse_dn_envelopes(messages_frame(spark, ODD))
    reasons = {r.reason for r in env.split_rejects(envelopes).select("reason").distinct().collect()}
    assert reasons <= set(env.REJECT_REASONS)
    assert reasons == set(env.REJECT_REASONS)
