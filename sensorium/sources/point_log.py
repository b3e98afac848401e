"""Point logs: text lines of five space-separated ``name:value`` tokens.

``tid:<tenant> ts:<epoch ms> compid:<component> thingid:<thing> dn:<text>``.
Fields are taken by position; the dn text is opaque.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT_LOG_COLUMNS = ["tenant_id", "ts_ms", "component_id", "thing_id", "dn"]


def _value(tokens, i: int):
    token = tokens.getItem(i)
    return F.substring(token, F.instr(token, ":") + 1, F.length(token))


def parse_point_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when it yields a point).

    A line is trimmed and split at runs of white space; it yields a point
    when it has exactly five tokens, each with a colon, a non-empty tenant,
    an integer time, a 64-bit component, a 32-bit thing and a non-empty dn.
    """
    text = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    staged = lines.select(F.col(column).alias("line"), F.split(text, r"\s+").alias("tokens"))
    tokens = F.col("tokens")
    shape_ok = (F.size(tokens) == 5) & F.forall(tokens, lambda t: t.contains(":"))
    fields = staged.select(
        "line", shape_ok.alias("shape_ok"),
        F.when(shape_ok, _value(tokens, 0)).alias("tenant_id"),
        F.when(shape_ok, _value(tokens, 1)).alias("ts_text"),
        F.when(shape_ok, _value(tokens, 2)).alias("component_text"),
        F.when(shape_ok, _value(tokens, 3)).alias("thing_text"),
        F.when(shape_ok, _value(tokens, 4)).alias("dn"))
    typed = fields.select(
        "line", "shape_ok", "tenant_id", "dn",
        F.col("ts_text").try_cast("bigint").alias("ts_ms"),
        F.col("component_text").try_cast("bigint").alias("component_id"),
        F.col("thing_text").try_cast("int").alias("thing_id"))
    reason = (F.when(~F.col("shape_ok"), F.lit("bad_shape"))
              .when(F.col("tenant_id") == "", F.lit("no_tenant"))
              .when(F.col("ts_ms").isNull(), F.lit("bad_ts"))
              .when(F.col("component_id").isNull(), F.lit("bad_component"))
              .when(F.col("thing_id").isNull(), F.lit("bad_thing"))
              .when(F.col("dn") == "", F.lit("no_dn")))
    return typed.select("line", *POINT_LOG_COLUMNS, reason.alias("reason"))


def read_point_log(lines: DataFrame, column: str = "line") -> DataFrame:
    """Points of a point log; repeated lines yield repeated rows."""
    return parse_point_log(lines, column).filter(F.col("reason").isNull()).select(*POINT_LOG_COLUMNS)


def point_log_rejects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lines that yield no point, with the reason."""
    return parse_point_log(lines, column).filter(F.col("reason").isNotNull()).select("line", "reason")
