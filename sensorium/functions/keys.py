"""Store keys of the usage statistics, the export format of the counters.

The templates below are the key formats consumers read; ``{tenant}``,
``{day}`` and ``{component}`` are filled with decimal ids and yyyy-MM-dd days.
The tenant counter keeps its historical spelling ``tenanid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PREFIX = "htstream:"

#: Statistic name -> key template (without prefix).
KEY_TEMPLATES = {
    "points_total": "total:dp",
    "points_by_tenant": "total:dp:tenanid:{tenant}",
    "points_by_tenant_day": "total:dp:tenantid:{tenant}:date:{day}",
    "points_by_day": "total:dp:date:{day}",
    "points_by_component": "total:dp:compid:{component}",
    "distinct_dns": "unique:dn",
    "distinct_things": "unique:thingid",
    "distinct_things_by_day": "unique:thingid:date:{day}",
    "distinct_things_by_tenant_day": "unique:thingid:tenantid:{tenant}:date:{day}",
    "distinct_components_by_tenant_day": "unique:compid:tenantid:{tenant}:date:{day}",
    "active_dns": "unique:dn:active:30",
    "active_things_by_tenant": "unique:thingid:active:30:tenantid:{tenant}",
    "active_components_by_tenant": "unique:compid:active:30:tenantid:{tenant}",
}

#: Key of a registry entry in the key-value store.
REGISTRY_KEY_TEMPLATE = "ht:dn:tid:{tenant}:dsn:{dsn}:metric:{metric}"


def render(template: str, prefix: str = "", **fields: Column) -> Column:
    """Build a key column from a template whose placeholders name columns."""
    parts: list[Column] = [F.lit(prefix)] if prefix else []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(fields[rest[start + 1:end]].cast("string"))
        rest = rest[end + 1:]
    return F.concat(*parts)


def statistic_key(stat: str, prefix: str = DEFAULT_PREFIX, **fields: Column) -> Column:
    return render(KEY_TEMPLATES[stat], prefix, **fields)


def registry_key(tenant: Column, dsn: Column, metric: Column) -> Column:
    return render(REGISTRY_KEY_TEMPLATE, "", tenant=tenant, dsn=dsn, metric=metric)
