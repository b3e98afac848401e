"""Device-number registry: upserts, lookups and misses.

The registry maps (tenant_id, dsn, metric), compared exactly, to a base64 dn.
Later entries win and nothing is ever deleted.  Joins against it use a
broadcast only when a row count shows it is small; otherwise they are shuffle
joins that adaptive execution may still turn into broadcasts.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium import schemas
from sensorium.functions import device_numbers as dnf
from sensorium.functions.json import is_json_object
from sensorium.functions.keys import registry_key
from sensorium.operators.joins import small_side
from sensorium.session import ship_package

KEY = ["tenant_id", "dsn", "metric"]
REGISTRY_COLUMNS = ["tenant_id", "dsn", "metric", "dn", "load_id", "redis_key"]


def upsert_registry(entries: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The registry after applying ``entries`` (in fetched_at, load_id,
    position order) on top of an ``existing`` registry table.

    Entries with any NULL key field or NULL dn are skipped.  Per key the last
    entry's dn wins, even when it is not a valid device number.  ``max_by``
    has a partial step, so repeated keys reduce before the shuffle.  The
    result keeps ``fetched_at`` and ``position`` of the winning entry so that
    it can serve as ``existing`` for the next load; keys absent from the new
    entries are kept.
    """
    cols = ["tenant_id", "dsn", "metric", "dn", "load_id", "fetched_at", "position"]
    rows = entries.filter(F.col("tenant_id").isNotNull() & F.col("dsn").isNotNull()
                          & F.col("metric").isNotNull() & F.col("dn").isNotNull()).select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    order = F.struct("fetched_at", "load_id", "position")
    latest = rows.groupBy(*KEY).agg(F.max_by(F.struct("dn", "load_id", "fetched_at", "position"), order).alias("w"))
    return latest.select(*KEY, F.col("w.dn").alias("dn"), F.col("w.load_id").alias("load_id"),
                         registry_key(F.col("tenant_id"), F.col("dsn"), F.col("metric")).alias("redis_key"),
                         F.col("w.fetched_at").alias("fetched_at"), F.col("w.position").alias("position"))


def lookup_device_numbers(samples: DataFrame, registry: DataFrame, max_broadcast_rows: int | None = None) -> DataFrame:
    """Attach ``dn_b64``, the registry dn of each sample's exact key, or NULL.

    ``samples`` carries ``tenant_id``, ``dsn`` and ``metric``; a NULL in any
    of them never matches.  The registry holds one row per key, so the left
    join never multiplies samples.  A registry column ``source`` comes along.
    """
    reg = registry.select(*KEY, F.col("dn").alias("dn_b64"), *[c for c in registry.columns if c == "source"])
    reg = small_side(reg, max_broadcast_rows)
    return samples.join(reg, on=KEY, how="left")


def response_dns(responses: DataFrame) -> DataFrame:
    """Every answer of the lookup service: its key, ``fetched_at`` and ``dn``.

    ``dn`` is the body's ``data.dn`` for a 200 answer whose body is a JSON object with
    an object ``data`` and a non-null dn, else "0".
    """
    parsed = responses.select(
        *KEY, "status", "fetched_at", "body",
        F.from_json("body", schemas.REGISTRY_RESPONSE_TEXT, schemas.JSON_OPTIONS).alias("_r"))
    found = ((F.col("status") == 200) & is_json_object(F.col("body"), F.col("_r"))
             & F.col("_r.data.dn").isNotNull())
    return parsed.select(*KEY, "fetched_at", F.when(found, F.col("_r.data.dn")).otherwise(F.lit("0")).alias("dn"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per key, the ``dn`` of the answer that counts: the latest ``fetched_at``, one holding a dn winning ties."""
    order = F.struct("fetched_at", (F.col("dn") != "0").alias("has_dn"))
    return response_dns(responses).groupBy(*KEY).agg(F.max_by("dn", order).alias("dn"))


def known_keys(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """When each key first had a valid device number, from registry entries or lookup answers: ``known_at`` and ``dn`` in hex.

    Of several at that time, the last registry entry counts, else the greatest dn.
    """
    number = dnf.base64_dn_to_hex(F.col("dn")).alias("dn")
    nothing = F.lit(0).cast("bigint")
    loaded = entries.select(*KEY, "fetched_at", F.lit(1).alias("entry"), "load_id", F.col("position").cast("bigint").alias("position"), number)
    answered = response_dns(responses).select(*KEY, "fetched_at", F.lit(0).alias("entry"), nothing.alias("load_id"), nothing.alias("position"), number)
    earliest = F.max(F.struct((-F.unix_micros("fetched_at")).alias("before"), "entry", "load_id", "position", "dn")).alias("w")
    return (loaded.union(answered).dropna(subset=[*KEY, "dn", "fetched_at"]).groupBy(*KEY).agg(earliest)
            .select(*KEY, F.timestamp_micros(-F.col("w.before")).alias("known_at"), F.col("w.dn").alias("dn")))


def registry_misses(lookups: DataFrame) -> DataFrame:
    """Different keys, all three non-NULL, that the registry could not resolve."""
    return (lookups.filter(F.col("dn_b64").isNull() & F.col("tenant_id").isNotNull()
                           & F.col("dsn").isNotNull() & F.col("metric").isNotNull())
            .select(*KEY).distinct())


def resolve_misses_from_responses(misses: DataFrame, responses: DataFrame) -> DataFrame:
    """Answer each missing key from recorded lookup-service responses; "0"
    when there is none or it holds no dn."""
    answers = latest_responses(responses)
    resolved = misses.join(answers, on=KEY, how="left")
    dn = F.coalesce(F.col("dn"), F.lit("0"))
    return resolved.select(*KEY, dn.alias("dn"), (dn != "0").alias("found"))


FETCH_SCHEMA = "tenant_id STRING, dsn STRING, metric STRING, dn STRING, found BOOLEAN"


def resolve_misses_with(misses: DataFrame, fetch: Callable[[str, str, str], str | None], parallel: int = 16,
                        attempts: int = 3, pause: float = 0.5) -> DataFrame:
    """Ask a lookup service once per missing key, with up to ``parallel`` requests of each task under way.

    ``fetch(tenant_id, dsn, metric)`` returns the dn text or None; it runs in threads
    on executors, with the keys already deduplicated.  A key that the service does
    not know has the dn "0" and is not ``found``.  A request that fails is repeated
    after a growing ``pause``; after the last of the ``attempts``, ``dn`` and ``found`` are
    NULL, so that the key can be asked for again later.
    """
    def ask(key: tuple[str, str, str]) -> tuple[str | None, bool | None]:
        for attempt in range(attempts):
            try:
                dn = fetch(*key) or "0"
                return dn, dn != "0"
            except Exception as error:  # whatever the caller's client raises
                logging.getLogger(__name__).warning("lookup of %s failed: %r", key, error)
                time.sleep(pause * 2 ** attempt if attempt < attempts - 1 else 0)
        return None, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(parallel) as pool:
            for batch in batches:
                answers = list(pool.map(ask, batch[KEY].itertuples(index=False, name=None)))
                yield pd.DataFrame({**{c: batch[c] for c in KEY}, "dn": pd.Series([dn for dn, _ in answers], batch.index, object),
                                    "found": pd.Series([found for _, found in answers], batch.index, object)})

    ship_package(misses.sparkSession)
    return misses.select(*KEY).mapInPandas(run, FETCH_SCHEMA)


def found_entries(resolved: DataFrame, load_id: int, fetched_at) -> DataFrame:
    """Found answers as registry entries of a new load, ready for
    :func:`upsert_registry`; "0" answers are never written."""
    return (resolved.filter(F.col("found"))
            .select(*KEY, "dn", F.lit(load_id).cast("bigint").alias("load_id"),
                    F.lit(fetched_at).cast("timestamp").alias("fetched_at"),
                    F.lit(0).alias("position")))
