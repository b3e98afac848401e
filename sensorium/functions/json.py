"""JSON helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: JSON white space.
JSON_SPACE = " \t\n\r"
#: A closing brace before anything but a comma, bracket or brace; or before a comma, but not inside an array.
AFTER_OBJECT = r"\}\s*[^\s,\]}]|\]\s*\}\s*,|^[^\[]*\}\s*,"


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object after surrounding white space.

    ``parsed`` is the result of ``from_json`` with a corrupt-record column.  A
    clean parse is trusted; a record flagged corrupt only because a field had
    an unexpected type is re-checked with ``json_object_keys``, which fails on
    anything but an object.  The JSON reader silently ignores text after the
    object; where a closing brace is followed by what may be such text, the value
    is read again as the only element of an array.
    """
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    shape = trimmed.startswith("{") & trimmed.endswith("}")
    clean = parsed.isNotNull() & parsed["_corrupt"].isNull()
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1
    # A conditional, so that only such values are read twice: Spark may compute both sides of an "or" for all rows.
    whole = shape & F.when(text.rlike(AFTER_OBJECT), F.coalesce(alone, F.lit(False))).otherwise(F.lit(True))
    return (F.when(text.isNull(), F.lit(False))
            .when(clean, whole)
            .otherwise(whole & F.json_object_keys(text).isNotNull()))


def object_elements(text: Column, parsed: Column, element: StructType) -> Column:
    """The array ``data`` of an object, also where some of its elements are no objects: those are NULL.

    The JSON reader gives up the whole array for one such element and flags the
    record as corrupt; only then are the elements read one by one.
    """
    texts = F.from_json(text, "struct<data: array<string>>")["data"]
    one_by_one = F.transform(texts, lambda e: F.when(e.startswith("{"), F.from_json(e, element)))
    return F.when(parsed["_corrupt"].isNull(), parsed["data"]).otherwise(F.coalesce(parsed["data"], one_by_one))
