from pyspark.sql import functions as F

from sensorium.plans.point_log import report
from sensorium.sources import point_log as log

D1, D2 = 1504572139154, 1504772139154
# The 24-line offline fixture: (tenant, day time, thing) per line; line n has component 10000 + n.
LAYOUT = ([(1, D1, 100001)] * 3 + [(1, D1, 100002)] * 3 + [(1, D2, 100002)] + [(2, D2, 100003)] * 5
          + [(3, D2, 100004)] * 6 + [(3, D2, 100005)] * 3 + [(3, D2, 100006)] + [(3, D2, 100007)] * 2)


def golden_lines():
    return [f"tid:{t} ts:{ts} compid:{10000 + n} thingid:{th} dn:AAAAAQAAABAAAAAAAANqzg=={n}"
            for n, (t, ts, th) in enumerate(LAYOUT, start=1)]


def test_golden_report(spark):
    lines = spark.createDataFrame([(x,) for x in golden_lines()], "line STRING")
    rows = report(log.read_point_log(lines)).collect()
    got = {(r.stat, r.tenant_id, r.day): r.n for r in rows}
    d1, d2 = "2017-09-05", "2017-09-07"
    assert got[("points_total", None, None)] == 24
    assert got[("distinct_dns", None, None)] == 24
    assert got[("distinct_things", None, None)] == 7
    assert {k[1]: v for k, v in got.items() if k[0] == "points_by_tenant"} == {"1": 7, "2": 5, "3": 12}
    assert {k[2]: v for k, v in got.items() if k[0] == "points_by_day"} == {d1: 6, d2: 18}
    assert {k[2]: v for k, v in got.items() if k[0] == "last_seen_things_by_day"} == {d1: 1, d2: 6}
    four = {("1", d1): 6, ("1", d2): 1, ("2", d2): 5, ("3", d2): 12}
    assert {k[1:]: v for k, v in got.items() if k[0] == "points_by_tenant_day"} == four
    assert {k[1:]: v for k, v in got.items() if k[0] == "last_seen_components_by_tenant_day"} == four
    assert {k[1:]: v for k, v in got.items() if k[0] == "last_seen_things_by_tenant_day"} == {
        ("1", d1): 1, ("1", d2): 1, ("2", d2): 1, ("3", d2): 4}


def test_odd_lines(spark):
    lines = [
        "tid:1 ts:5 compid:7 thingid:8 dn:abc",
        "  tid:1   ts:5 compid:7 thingid:8 dn:abc\r",
        "",
        "# comment line",
        "tid:1 ts:5 compid:7 thingid:8",
        "tid:1 ts: compid:7 thingid:8 dn:abc",
        "tid:1 ts:NaN compid:7 thingid:8 dn:abc",
        "tid: ts:5 compid:7 thingid:8 dn:abc",
        "tid:1 ts:5 compid:7 thingid:99999999999 dn:abc",
        "tid:1 ts:5 compid:7 thingid:8 dn:a:b",
        "tid:1 ts:5 compid:7 thingid:8 dn:",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    points = log.read_point_log(df).collect()
    assert [(p.tenant_id, p.ts_ms, p.component_id, p.thing_id, p.dn) for p in points] == [
        ("1", 5, 7, 8, "abc"), ("1", 5, 7, 8, "abc"), ("1", 5, 7, 8, "a:b")]
    assert log.point_log_rejects(df).count() == len(lines) - 3
    assert log.point_log_rejects(df).filter(F.col("reason").isNull()).count() == 0


def test_report_keeps_rejected_lines(spark, data_root, work_dir):
    import os

    from sensorium.plans.point_log import point_log_report, rejected_lines
    path = os.path.join(data_root, "odd", "point_log.parquet")
    assert point_log_report(spark, os.path.join(data_root, "odd"), work_dir).count() > 0
    rejected = rejected_lines(spark, work_dir)
    lines = spark.read.parquet(path)
    assert rejected.count() + log.read_point_log(lines).count() == lines.count()
    assert rejected.filter(F.col("reason").isNull() | F.col("line").isNull()).count() == 0


def test_report_of_an_empty_log(spark):
    from sensorium.plans.point_log import TOTALS, report
    points = spark.createDataFrame([], "tenant_id STRING, ts_ms BIGINT, component_id BIGINT, thing_id INT, dn STRING")
    assert sorted(tuple(r) for r in report(points).collect()) == sorted((stat, None, None, 0) for stat in TOTALS)
