import datetime
from collections import defaultdict

from sensorium.operators import activity

EPOCH = datetime.datetime(1970, 1, 1)


def _points(spark):
    # (arrival second offset, tenant, thing, component, dn); made-up activity.
    base = 1_770_000_000
    rows = [(0, "a", 1, 10, "D1"), (3, "a", 2, 11, "D2"), (4.999, "a", 1, 10, "D1"), (5, "b", 1, 12, "D3"),
            (29, "a", 3, 13, "D4"), (30, "a", 1, 10, "D1"), (61, "b", 2, 12, "D3"), (61, "b", 2, 12, "D3")]
    data = [(EPOCH + datetime.timedelta(seconds=base + s), t, th, c, d) for s, t, th, c, d in rows]
    return spark.createDataFrame(data, "arrival_time TIMESTAMP, tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING"), rows, base


def _brute(rows, base, length, slide, key, member):
    out = defaultdict(set)
    for s, t, th, c, d in rows:
        us = int(round((base + s) * 1_000_000))
        end = (us // (slide * 1_000_000) + 1) * slide * 1_000_000
        while end - length * 1_000_000 <= us:
            vals = {"tenant": t, "thing": th, "component": c, "dn": d}
            out[(end, vals[key] if key else None)].add(vals[member])
            end += slide * 1_000_000
    return {k: len(v) for k, v in out.items()}


def _micros(ts):
    return int((ts - EPOCH).total_seconds() * 1_000_000)


def test_windows_against_brute_force(spark):
    points, rows, base = _points(spark)
    for length, slide in ((30, 5), (20, 15), (10, 10)):
        got = {(_micros(r.window_end), r.tenant_id): r.active_things
               for r in activity.active_things_by_tenant(points, length, slide).collect()}
        assert got == _brute(rows, base, length, slide, "tenant", "thing")
        dns = {(_micros(r.window_end), None): r.active_dns for r in activity.active_dns(points, length, slide).collect()}
        assert dns == _brute(rows, base, length, slide, None, "dn")


def test_long_windows_over_the_edges_of_parts(spark, monkeypatch):
    """Members that pause, return and stay active over several parts count once in each window."""
    monkeypatch.setattr(activity, "PART_WINDOWS", 7)
    base, seconds = 1_770_000_000, [0, 1, 1, 2, 9, 30, 31, 75, 76, 130, 131, 400]
    rows = [(s + shift, tenant, thing, thing, f"D{thing}") for s in seconds
            for tenant, thing, shift in (("a", 1, 0), ("a", 2, 3), (None, 1, 8))]
    data = [(EPOCH + datetime.timedelta(seconds=base + s), *rest) for s, *rest in rows]
    points = spark.createDataFrame(data, "arrival_time TIMESTAMP, tenant_id STRING, thing_id INT, component_id BIGINT, dn STRING")
    for length, slide in ((60, 1), (60, 7), (5, 10), (1, 1)):
        got = activity.active_things_by_tenant(points, length, slide).collect()
        counts = {(_micros(r.window_end), r.tenant_id): r.active_things for r in got}
        assert counts == _brute(rows, base, length, slide, "tenant", "thing")
        assert len(got) == len(counts)


def test_intervals_and_snapshot(spark):
    points, rows, base = _points(spark)
    got = {_micros(r.batch_start): r.distinct_things for r in activity.batch_distinct_things(points).collect()}
    assert got == {(base + 0) * 10**6: 2, (base + 5) * 10**6: 1, (base + 25) * 10**6: 1,
                   (base + 30) * 10**6: 1, (base + 60) * 10**6: 1}
    as_of = EPOCH + datetime.timedelta(seconds=base + 33)
    snap = {r.tenant_id: (r.active_things, r.active_components) for r in activity.gauge_snapshot(points, as_of).collect()}
    assert snap == {"a": (3, 3), "b": (1, 1)}
    late = EPOCH + datetime.timedelta(seconds=base + 200)
    snap = {r.tenant_id: (r.active_things, r.active_components) for r in activity.gauge_snapshot(points, late).collect()}
    assert snap == {"a": (0, 0), "b": (0, 0)}
