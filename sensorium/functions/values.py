"""Numeric reading of sample values, which arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters ignored around a value.
WHITE_SPACE = " \t\n\r\f\u000b"
#: A plain decimal number: sign, digits, optional point, optional exponent.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
#: Not-a-number and infinities, any case and sign.
NAN = r"^(?i)[+-]?nan\z"
INFINITY = r"^(?i)[+-]?inf(inity)?\z"


def parse_number(raw: Column) -> Column:
    """The value of a text as a DOUBLE; NULL when it is not a number.

    Surrounding white space is ignored.  ``NaN`` and ``Inf``/``Infinity``
    (any case and sign) give NaN and the infinities; text such as ``1,5``,
    units or states gives NULL.
    """
    text = F.trim(raw, F.lit(WHITE_SPACE))
    return (F.when(text.rlike(DECIMAL), text.try_cast("double"))
            .when(text.rlike(NAN), F.lit(float("nan")))
            .when(text.rlike(INFINITY),
                  F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero at ``places`` decimals of the shortest decimal form.

    Spark's ``round`` on a DOUBLE works on its shortest decimal text, so 1.005
    gives 1.01; NaN and infinities pass through unchanged.
    """
    return F.round(value, places)
