"""Version-1 (time-based) UUIDs as store keys, built and decoded with column expressions.

A version-1 UUID holds a 60-bit count of 100-nanosecond ticks since
1582-10-15 00:00 UTC, split into time-low, time-mid and time-high fields,
then a variant-tagged clock sequence and a 48-bit node. Built keys use the
clock sequence for the route (0 <= route < 2**14) and the node for the
tuple's sequence number with the multicast bit set (0 <= seq < 2**40), so
keys cannot collide while (instant, route, seq) is unique.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ticks of 100 ns between 1582-10-15 00:00 UTC and 1970-01-01 00:00 UTC.
GREGORIAN_OFFSET_TICKS = 122_192_928_000_000_000
# The same offset in microseconds.
GREGORIAN_OFFSET_MICROS = 12_219_292_800_000_000

MAX_ROUTE = 1 << 14
MAX_SEQ = 1 << 40

HEX_UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
V1_UUID_RE = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"


def time_uuid(ts: Column, route: Column, seq: Column) -> Column:
    """A version-1 UUID embedding ``ts`` to the microsecond; fails on keys that could collide."""
    ticks = F.unix_micros(ts) * F.lit(10) + F.lit(GREGORIAN_OFFSET_TICKS)
    low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF)).bitwiseOR(F.lit(0x1000))
    clock = route.cast("long").bitwiseOR(F.lit(0x8000))
    node = seq.cast("long").bitwiseOR(F.lit(MAX_SEQ))
    text = F.format_string("%08x-%04x-%04x-%04x-%012x", low, mid, high, clock, node)
    bad = (ts.isNull() | route.isNull() | seq.isNull() | (route < 0) | (route >= MAX_ROUTE)
           | (seq < 0) | (seq >= MAX_SEQ))
    return F.when(bad, F.raise_error(F.lit("time_uuid needs a non-null instant, 0 <= route < 2^14 and 0 <= seq < 2^40"))) \
        .otherwise(text)


def is_hex_uuid(key: Column) -> Column:
    """True for 36 characters in 8-4-4-4-12 groups of hex digits (either case)."""
    return F.coalesce(key.rlike(HEX_UUID_RE), F.lit(False))


def is_v1_uuid(key: Column) -> Column:
    """True for a well-formed version-1 key with the RFC 4122 variant."""
    return F.coalesce(key.rlike(V1_UUID_RE), F.lit(False))


def _hex(key: Column, start: int, length: int) -> Column:
    return F.conv(F.substring(key, start, length), 16, 10).cast("long")


def uuid_ticks(key: Column) -> Column:
    """The 60-bit time field of a well-formed UUID, whatever its version."""
    low = _hex(key, 1, 8)
    mid = _hex(key, 10, 4)
    high = _hex(key, 16, 3)
    return F.shiftleft(high, 48).bitwiseOR(F.shiftleft(mid, 32)).bitwiseOR(low)


def ticks_to_instant(ticks: Column) -> Column:
    # exact integer division: a double cannot hold 60-bit tick counts to the microsecond
    """100-nanosecond ticks since 1582-10-15 as an instant, truncated to the microsecond."""
    micros = (ticks.cast("decimal(20,0)") / F.lit(10)).cast("long")
    return F.timestamp_micros(micros - F.lit(GREGORIAN_OFFSET_MICROS))


def uuid_instant(key: Column) -> Column:
    """The instant embedded in a version-1 key, truncated to the microsecond; null for other keys."""
    return F.when(is_v1_uuid(key), ticks_to_instant(uuid_ticks(key)))


def uuid_version(key: Column) -> Column:
    """The version digit (13th hex digit) of a well-formed key."""
    return F.when(is_hex_uuid(key), _hex(key, 15, 1).cast("int"))


def uuid_variant(key: Column) -> Column:
    """``rfc4122`` when the top two bits of the 17th hex digit are 10, else ``other``."""
    top = F.shiftright(_hex(key, 20, 1), 2)
    return F.when(is_hex_uuid(key), F.when(top == 2, F.lit("rfc4122")).otherwise(F.lit("other")))


def uuid_clock_seq(key: Column) -> Column:
    """The 14 low bits of the fourth group."""
    return _hex(key, 20, 4).bitwiseAND(F.lit(0x3FFF)).cast("int")


def uuid_node(key: Column) -> Column:
    """The last group (48 bits) as a number."""
    return _hex(key, 25, 12)
