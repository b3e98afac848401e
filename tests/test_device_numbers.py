import pytest
from pyspark.sql import functions as F

from sensorium.functions import device_numbers as dn

# (tenant, thing, component, hex, base64)
KNOWN = [
    (1, 16, 223950, "00000001000000100000000000036ACE", "AAAAAQAAABAAAAAAAANqzg=="),
    (10, 10, 10, "0000000A0000000A000000000000000A", "AAAACgAAAAoAAAAAAAAACg=="),
    (-1, -2, -3, "FFFFFFFFFFFFFFFEFFFFFFFFFFFFFFFD", "//////////7//////////Q=="),
]


def test_known_device_numbers(spark):
    df = spark.createDataFrame([k for k in KNOWN], "tenant INT, thing INT, component BIGINT, hex STRING, b64 STRING")
    out = df.select(
        dn.encode_hex(F.col("tenant"), F.col("thing"), F.col("component")).alias("enc"),
        dn.base64_dn_to_hex(F.col("b64")).alias("from_b64"),
        dn.hex_dn(F.lower(F.col("hex"))).alias("from_lower"),
        dn.tenant_of(F.col("hex")).alias("t"), dn.thing_of(F.col("hex")).alias("th"),
        dn.component_of(F.col("hex")).alias("c"), "hex", "tenant", "thing", "component",
        F.base64(F.unhex(F.col("hex"))).alias("b64_out"), "b64").collect()
    for r in out:
        assert r.enc == r.hex == r.from_b64 == r.from_lower
        assert (r.t, r.th, r.c) == (r.tenant, r.thing, r.component)
        assert r.b64_out == r.b64


def test_round_trip_over_signed_range(spark):
    edges32 = [-2**31, -2**31 + 1, -1, 0, 1, 2**31 - 1, 123456789, -987654321]
    edges64 = [-2**63, -2**63 + 1, -1, 0, 1, 2**63 - 1, 4000013523, -7000000000000000099]
    rows = [(a, b, c) for a in edges32[:4] + edges32[4:] for b in edges32[::2] for c in edges64]
    df = spark.createDataFrame(rows, "tenant INT, thing INT, component BIGINT")
    h = dn.encode_hex(F.col("tenant"), F.col("thing"), F.col("component"))
    back = df.select("tenant", "thing", "component", h.alias("h")).select(
        "tenant", "thing", "component", dn.tenant_of(F.col("h")).alias("t2"),
        dn.thing_of(F.col("h")).alias("th2"), dn.component_of(F.col("h")).alias("c2"),
        F.length("h").alias("len"))
    bad = back.filter((F.col("tenant") != F.col("t2")) | (F.col("thing") != F.col("th2"))
                      | (F.col("component") != F.col("c2")) | (F.col("len") != 32)).count()
    assert bad == 0


@pytest.mark.parametrize("text,expected", [
    ("AAAAAQAAABAAAAAAAANqzg==", "00000001000000100000000000036ACE"),
    ("00000001000000100000000000036ACE", None),   # 32 hex digits decode to 24 bytes
    (" AAAAAQAAABAAAAAAAANqzg==", None),          # surrounding white space
    ("AAAAAQAAABAAAAAAAANqzg=", None),
    ("AAAAAQAAABAAAA$AAAANqzg==", None),
    ("", None),
])
def test_base64_validation(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t STRING").select(dn.base64_dn_to_hex(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("00000001000000100000000000036acf", "00000001000000100000000000036ACF"),
    ("0", None), ("", None), ("ABC", None),
    ("00000001000000100000000000036AC", None),
    ("00000001000000100000000000036ACEFF", None),
    ("0000000100000010000000000003GACE", None),
])
def test_hex_validation(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t STRING").select(dn.hex_dn(F.col("t"))).first()[0] == expected
