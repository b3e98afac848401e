"""Export of the usage statistics as store keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.functions.keys import DEFAULT_PREFIX
from sensorium.operators import keys
from sensorium.plans.dn_points import dn_points


def render_keys(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return keys.render_keys(keys.usage_statistics(dn_points(spark, base_dir)), prefix)


# Reference SQL (DuckDB): the ten statistics rendered as store keys.

def _keys_over(points_sql: str, prefix: str = DEFAULT_PREFIX) -> str:
    p = prefix.replace("'", "''")
    return (
        "WITH points AS (" + points_sql + ")\n"
        f"SELECT '{p}total:dp' AS key, count(*)::BIGINT AS value FROM points\n"
        f"UNION ALL SELECT '{p}total:dp:tenanid:' || tenant_id, count(*) FROM points GROUP BY tenant_id\n"
        f"UNION ALL SELECT '{p}total:dp:tenantid:' || tenant_id || ':date:' || day, count(*) FROM points "
        "GROUP BY tenant_id, day\n"
        f"UNION ALL SELECT '{p}total:dp:date:' || day, count(*) FROM points GROUP BY day\n"
        f"UNION ALL SELECT '{p}total:dp:compid:' || component_id, count(*) FROM points GROUP BY component_id\n"
        f"UNION ALL SELECT '{p}unique:dn', count(DISTINCT dn) FROM points\n"
        f"UNION ALL SELECT '{p}unique:thingid', count(DISTINCT thing_id) FROM points\n"
        f"UNION ALL SELECT '{p}unique:thingid:date:' || day, count(DISTINCT thing_id) FROM points GROUP BY day\n"
        f"UNION ALL SELECT '{p}unique:thingid:tenantid:' || tenant_id || ':date:' || day, count(DISTINCT thing_id) "
        "FROM points GROUP BY tenant_id, day\n"
        f"UNION ALL SELECT '{p}unique:compid:tenantid:' || tenant_id || ':date:' || day, "
        "count(DISTINCT component_id) FROM points GROUP BY tenant_id, day")


def _render_keys_sql() -> str:
    from sensorium.plans.dn_points import DN_POINTS_SQL
    return _keys_over(DN_POINTS_SQL)


RENDER_KEYS_SQL = _render_keys_sql()
