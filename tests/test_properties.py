"""Property tests on random inputs built by the tests."""

import math
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dn
from sensorium.functions.time import day_of
from sensorium.functions.values import parse_number
from sensorium.operators.keys import render_keys, usage_statistics
from sensorium.operators.stats import last_seen_things_by_tenant_day

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
INT32 = st.integers(-2**31, 2**31 - 1)
INT64 = st.integers(-2**63, 2**63 - 1)


@SETTINGS
@given(st.lists(st.tuples(INT32, INT32, INT64), min_size=1, max_size=200))
def test_device_number_round_trip(spark, triples):
    df = spark.createDataFrame(triples, "tenant INT, thing INT, component BIGINT")
    h = dn.encode_hex(F.col("tenant"), F.col("thing"), F.col("component"))
    b64 = F.base64(F.unhex(h))
    rows = df.select("tenant", "thing", "component", h.alias("h"), dn.base64_dn_to_hex(b64).alias("h2")).select(
        "*", dn.tenant_of(F.col("h")).alias("t"), dn.thing_of(F.col("h")).alias("th"),
        dn.component_of(F.col("h")).alias("c")).collect()
    for r in rows:
        assert (r.t, r.th, r.c) == (r.tenant, r.thing, r.component)
        assert r.h == r.h2 and len(r.h) == 32
        assert int(r.h, 16).to_bytes(16, "big") == (r.tenant.to_bytes(4, "big", signed=True)
                                                     + r.thing.to_bytes(4, "big", signed=True)
                                                     + r.component.to_bytes(8, "big", signed=True))


NUMBER_TEXT = st.from_regex(r"\A[ \t]{0,2}[+-]?([0-9]{1,6}(\.[0-9]{0,4})?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?[ ]{0,2}\Z")
OTHER_TEXT = st.text(alphabet="0123456789.,eE+- abcxyzNnaIif", max_size=8)


@SETTINGS
@given(st.lists(st.one_of(NUMBER_TEXT, OTHER_TEXT), min_size=1, max_size=100))
def test_parse_number_agrees_with_python(spark, texts):
    decimal = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
    special = re.compile(r"[+-]?(nan|inf|infinity)", re.I)
    rows = spark.createDataFrame([(t,) for t in texts], "raw STRING").select(
        "raw", parse_number(F.col("raw")).alias("v")).collect()
    for r in rows:
        text = r.raw.strip(" \t\n\r\f\v")
        if decimal.fullmatch(text) or special.fullmatch(text):
            expected = float(text)
            assert (math.isnan(r.v) and math.isnan(expected)) or r.v == expected, r.raw
        else:
            assert r.v is None, r.raw


POINT = st.tuples(st.sampled_from(["1", "2", "10", "β"]), st.integers(1, 4), st.integers(-3, 3),
                  st.integers(0, 4 * 86_400_000))


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60))
def test_store_keys_against_brute_force(spark, points):
    rows = [(t, th, c, f"DN{t}-{th}-{c}", ts) for t, th, c, ts in points]
    df = spark.createDataFrame(rows, "tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING, ts_ms BIGINT")
    got = {r.key: r.value for r in render_keys(usage_statistics(df)).collect()}

    def day(ts):
        return ["1970-01-01", "1970-01-02", "1970-01-03", "1970-01-04", "1970-01-05"][ts // 86_400_000]

    expected = defaultdict(int)
    sets = defaultdict(set)
    for t, th, c, d, ts in rows:
        dd = day(ts)
        for key in ("htstream:total:dp", f"htstream:total:dp:tenanid:{t}", f"htstream:total:dp:tenantid:{t}:date:{dd}",
                    f"htstream:total:dp:date:{dd}", f"htstream:total:dp:compid:{c}"):
            expected[key] += 1
        sets["htstream:unique:dn"].add(d)
        sets["htstream:unique:thingid"].add(th)
        sets[f"htstream:unique:thingid:date:{dd}"].add(th)
        sets[f"htstream:unique:thingid:tenantid:{t}:date:{dd}"].add(th)
        sets[f"htstream:unique:compid:tenantid:{t}:date:{dd}"].add(c)
    expected.update({k: len(v) for k, v in sets.items()})
    assert got == dict(expected)


@SETTINGS
@given(st.lists(POINT, min_size=1, max_size=60))
def test_last_seen_against_brute_force(spark, points):
    df = spark.createDataFrame(points, "tenant_id STRING, thing_id INT, component_id BIGINT, ts_ms BIGINT")
    got = {(r.tenant_id, r.day): r.n for r in last_seen_things_by_tenant_day(df).collect()}
    last = {}
    for t, th, c, ts in points:
        if th not in last or (ts, t) > last[th]:
            last[th] = (ts, t)
    expected = defaultdict(int)
    for ts, t in last.values():
        expected[(t, day_of_py(ts))] += 1
    assert got == dict(expected)
    assert sum(got.values()) == len({p[1] for p in points})


def day_of_py(ts):
    import datetime
    return (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ts)).strftime("%Y-%m-%d")


def test_day_in_time_zone(spark):
    df = spark.createDataFrame([(1504803314145,), (0,), (-1,)], "ts_ms BIGINT")
    got = df.select(day_of(F.col("ts_ms")).alias("utc"), day_of(F.col("ts_ms"), "Asia/Shanghai").alias("sh")).collect()
    assert [(r.utc, r.sh) for r in got] == [("2017-09-07", "2017-09-08"), ("1970-01-01", "1970-01-01"),
                                           ("1969-12-31", "1970-01-01")]


def test_cube_equals_the_four_counters(spark, data_root):
    import os

    from sensorium.plans import dn_points
    base = os.path.join(data_root, "sf0.01")
    cube = {(r.tenant_id, r.day): r.n for r in dn_points.point_counts_cube(spark, base).collect()}
    assert cube[(None, None)] == dn_points.points_total(spark, base).first().n
    assert {t: n for (t, d), n in cube.items() if t is not None and d is None} == {
        r.tenant_id: r.n for r in dn_points.points_by_tenant(spark, base).collect()}
    assert {(t, d): n for (t, d), n in cube.items() if t is not None and d is not None} == {
        (r.tenant_id, r.day): r.n for r in dn_points.points_by_tenant_day(spark, base).collect()}
    assert {d: n for (t, d), n in cube.items() if t is None and d is not None} == {
        r.day: r.n for r in dn_points.points_by_day(spark, base).collect()}
