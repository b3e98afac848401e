import json
import math

import pytest
from pyspark.sql import functions as F

from sensorium.functions.values import parse_number


@pytest.mark.parametrize("raw,expected", [
    ("1.005", 1.005), (" 24.77 ", 24.77), ("-12.54", -12.54), ("1.3346e+01", 13.346), ("+5", 5.0),
    (".5", 0.5), ("7.", 7.0), ("NaN", "nan"), ("-inf", float("-inf")), ("Infinity", float("inf")),
    ("INF", float("inf")), ("1,5", None), ("12 C", None), ("open", None), ("", None), (None, None),
    ("1.5d", None), ("0x10", None),
])
def test_parse_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "raw STRING").select(parse_number(F.col("raw"))).first()[0]
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


RULES = [  # rule_id, component_id, metric, op, threshold
    (1, 10, "flow", "gt", 150.0), (2, 10, "flow", "lt", 2.5), (3, 10, "flow", "gt", 225.0),
    (4, 10, "flow", "GT", 1.0), (5, 10, "flow", "between", 1.0), (6, 10, "flow", "gt", None),
    (7, 10, "flow", "gt", float("nan")), (8, 10, None, "gt", 1.0), (9, 10, "flow", "gt", 150.0),
    (10, 11, "flow", "eq", 3.0), (11, 11, "flow", "ne", 3.0), (12, 11, "flow", "ge", 3.0),
    (13, 11, "flow", "le", 3.0), (14, 10, "Flow", "gt", 0.0),
]
READINGS = [  # pos, component_id, metric, value
    (0, 10, "flow", 300.0), (1, 10, "flow", 1.0), (2, 10, "flow", 100.0), (3, 10, "flow", None),
    (4, 10, "flow", float("nan")), (5, 11, "flow", 3.0), (6, 11, "flow", 4.0), (7, 12, "flow", 1.0),
    (8, 10, "flow", float("inf")),
]


def _brute_force(rule_rows, reading_rows):
    ops = {"gt": lambda a, b: a > b, "ge": lambda a, b: a >= b, "lt": lambda a, b: a < b,
           "le": lambda a, b: a <= b, "eq": lambda a, b: a == b, "ne": lambda a, b: a != b}
    out = {}
    for pos, comp, metric, value in reading_rows:
        hits = []
        for rid, rcomp, rmetric, op, thr in rule_rows:
            if (rcomp == comp and rmetric == metric and op in ops and value is not None and value == value
                    and thr is not None and thr == thr and ops[op](value, thr)):
                hits.append(rid)
        out[pos] = sorted(set(hits))
    return out


def _frames(spark):
    rules = spark.createDataFrame(RULES, "rule_id BIGINT, component_id BIGINT, metric STRING, op STRING, threshold DOUBLE")
    rows = [(0, 0, pos, "t", 1, comp, "DN", metric, value, 5) for pos, comp, metric, value in READINGS]
    reads = spark.createDataFrame(rows, "kafka_partition INT, kafka_offset BIGINT, pos INT, tenant_id STRING, "
                                        "thing_id INT, component_id BIGINT, dn STRING, metric STRING, value DOUBLE, "
                                        "ts_ms BIGINT")
    return rules, reads
