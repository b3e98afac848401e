"""Device numbers (dn): 16 bytes, big-endian two's complement.

Bytes 0-3 hold the tenant, bytes 4-7 the thing (device) and bytes 8-15 the
component (sensor).  The canonical text form is 32 upper-case hex digits; the
registry and the point log carry base64 (24 characters with padding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX32 = r"^[0-9a-fA-F]{32}\z"
#: Padded standard base64 of exactly 16 bytes: 22 alphabet characters and "==".
BASE64_16 = r"^[A-Za-z0-9+/]{22}==\z"

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def hex_dn(text: Column) -> Column:
    """Upper-case hex of a dn given as hex of either case; NULL unless exactly 32 hex digits."""
    return F.when(text.rlike(HEX32), F.upper(text))


def base64_dn_to_hex(text: Column) -> Column:
    """Upper-case hex of a base64 dn; NULL unless it is padded base64 of exactly 16 bytes."""
    raw = F.unbase64(text)
    return F.when(text.rlike(BASE64_16) & (F.length(raw) == 16), F.hex(raw))


def _signed32(hex8: Column) -> Column:
    unsigned = F.conv(hex8, 16, 10).cast("bigint")
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")


def tenant_of(dn_hex: Column) -> Column:
    """Signed tenant id from bytes 0-3 of a valid upper-case hex dn."""
    return _signed32(F.substring(dn_hex, 1, 8))


def thing_of(dn_hex: Column) -> Column:
    """Signed thing id from bytes 4-7."""
    return _signed32(F.substring(dn_hex, 9, 8))


def component_of(dn_hex: Column) -> Column:
    """Signed component id from bytes 8-15 (``conv`` to base -10 is signed for 64 bits)."""
    return F.conv(F.substring(dn_hex, 17, 16), 16, -10).cast("bigint")


def _hex_digits(value: Column, digits: int) -> Column:
    """Two's-complement hex of an integer, left-padded to ``digits``."""
    if digits == 8:
        value = value.cast("bigint").bitwiseAND(F.lit(_TWO_32 - 1))
    return F.lpad(F.hex(value.cast("bigint")), digits, "0")


def encode_hex(tenant: Column, thing: Column, component: Column) -> Column:
    """32-digit upper-case hex dn from signed tenant, thing and component ids."""
    return F.concat(_hex_digits(tenant, 8), _hex_digits(thing, 8), _hex_digits(component, 16))
