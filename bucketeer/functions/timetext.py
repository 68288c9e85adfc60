"""Date texts as the store writes them, e.g. ``Wed Mar 04 13:37:21 UTC 2026``.

The text is the instant to the second (fraction dropped, never rounded) in the
writing host's zone, with the zone's short name. Formatting and parsing are
built from Spark column expressions, so they stay inside generated code.
Formatting assumes a UTC session zone, which the table readers set.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Zone short names that date texts may carry and their offsets from UTC in minutes.
ZONE_OFFSETS_MINUTES = {
    "UTC": 0,
    "GMT": 0,
    "EST": -300,
    "EDT": -240,
    "CET": 60,
    "CEST": 120,
    "IST": 330,
    "AEST": 600,
    "AEDT": 660,
}

# English month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

_TEXT_RE = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) ([A-Za-z]+) (\d{4})\z"
_ISO_RE = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z\z"


@cache
def zone_names(zone: str) -> dict[int, str]:
    """The short names a zone goes by, by its offset from UTC in seconds, as Java knows them."""
    jvm = SparkSession.active()._jvm
    place = jvm.java.time.ZoneId.of(zone)
    rules, namer = place.getRules(), jvm.java.time.format.DateTimeFormatter.ofPattern("zzz", jvm.java.util.Locale.ENGLISH)
    names, at, end = {}, jvm.java.time.Instant.EPOCH, jvm.java.time.Instant.parse("2100-01-01T00:00:00Z")
    while at is not None and at.isBefore(end):
        names[rules.getOffset(at).getTotalSeconds()] = namer.format(at.atZone(place))
        change = rules.nextTransition(at)
        at = change and change.getInstant()
    return names


def offset_seconds(ts: Column, zone: str | Column) -> Column:
    """How far a zone's clocks are ahead of UTC at an instant."""
    return ((F.unix_micros(F.from_utc_timestamp(ts, zone)) - F.unix_micros(ts)) / F.lit(1_000_000)).cast("int")


def bucket_text(ts: Column, zone: str = "UTC") -> Column:
    """The store's one-second bucket text of an instant, in ``zone`` (any IANA name)."""
    if zone == "UTC":
        return F.date_format(ts, "EEE MMM dd HH:mm:ss 'UTC' yyyy")
    local, offset = F.from_utc_timestamp(ts, zone), offset_seconds(ts, zone)
    name = F.coalesce(*[F.when(offset == seconds, text) for seconds, text in zone_names(zone).items()])
    return F.concat(F.date_format(local, "EEE MMM dd HH:mm:ss"), F.lit(" "), name, F.lit(" "), F.date_format(local, "yyyy"))


def _zone_offsets() -> Column:
    items = []
    for zone, minutes in ZONE_OFFSETS_MINUTES.items():
        items += [F.lit(zone), F.lit(minutes)]
    return F.create_map(*items)


def _months() -> Column:
    return F.array(*[F.lit(m) for m in MONTHS])


def parse_date_text(text: Column) -> Column:
    """Parse a store date text into an instant; anything unparseable is null.

    One regular-expression check validates the layout; the fields are then
    cut with ``split``. The weekday is not checked; the zone must be one of
    ``ZONE_OFFSETS_MINUTES``.
    """
    parts = F.split(text, " ")
    clock = F.split(parts[3], ":")
    month = F.array_position(_months(), parts[1]).cast("int")
    offset = F.element_at(_zone_offsets(), parts[4])
    wall = F.try_make_timestamp(
        parts[5].cast("int"), month, parts[2].cast("int"), clock[0].cast("int"), clock[1].cast("int"),
        clock[2].cast("decimal(16,6)"), F.lit("UTC"))
    ok = text.rlike(_TEXT_RE) & (month > 0) & offset.isNotNull()
    return F.when(ok, F.timestamp_micros(F.unix_micros(wall) - offset.cast("long") * F.lit(60_000_000)))


def parse_iso_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a UTC instant; anything else is null."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, _ISO_RE, i).cast("int")

    wall = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                                F.regexp_extract(text, _ISO_RE, 6).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(_ISO_RE), wall)


def zone_name_at(ts: Column, zone: Column, zones: Iterable[str]) -> Column:
    """The short zone name an instant is written with in a per-row zone, one of ``zones``."""
    names = [(f"{name} {seconds}", text) for name in zones for seconds, text in zone_names(name).items()]
    if not names:
        return F.lit(None).cast("string")
    known = F.create_map(*[F.lit(x) for pair in names for x in pair])
    return F.try_element_at(known, F.concat_ws(" ", zone, offset_seconds(ts, zone)))
