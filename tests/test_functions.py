"""Golden values for the column functions: date texts, time UUIDs, tags, draws."""

from __future__ import annotations

import datetime as dt
import uuid as uuidlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bucketeer.functions import timetext, timeuuid
from bucketeer.functions.draws import seeded_index
from bucketeer.functions.tags import strip_tags, tag_list, tagged
from bucketeer.functions.timetext import bucket_text, parse_date_text, parse_iso_utc
from bucketeer.functions.timeuuid import time_uuid, uuid_instant
from bucketeer.operators.stages import saver_row


def _instant(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


@pytest.mark.parametrize("ms,zone,text", [
    (1704067207179, "UTC", "Mon Jan 01 00:00:07 UTC 2024"),
    (1704067207179, "America/New_York", "Sun Dec 31 19:00:07 EST 2023"),
    (1719835200999, "Europe/London", "Mon Jul 01 13:00:00 BST 2024"),
    (1709251199999, "UTC", "Thu Feb 29 23:59:59 UTC 2024"),
])
def test_bucket_text(spark, ms, zone, text):
    df = spark.createDataFrame([(_instant(ms),)], "ts timestamp")
    assert df.select(bucket_text(F.col("ts"), zone)).first()[0] == text


def test_new_york_switches_to_daylight_time(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 6, 59, 59),), (dt.datetime(2026, 3, 8, 7, 0, 0),)], "ts timestamp")
    assert [r[0] for r in df.select(bucket_text(F.col("ts"), "America/New_York")).collect()] == [
        "Sun Mar 08 01:59:59 EST 2026", "Sun Mar 08 03:00:00 EDT 2026"]


def test_parse_date_text_zones_and_junk(spark):
    texts = ["Wed Mar 04 13:37:21 UTC 2026", "Wed Mar 04 08:37:21 EST 2026", "Wed Mar 04 19:07:21 IST 2026",
             "Thu Mar 05 00:37:21 AEDT 2026", "Wed Mar 04 14:37:21 CET 2026", "no time", "", None,
             "Wed Mar 04 13:37:21 PST 2026", "Wed Feb 30 13:37:21 UTC 2026", "2026-03-04T13:37:21Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text(F.col("t"))).collect()]
    instant = dt.datetime(2026, 3, 4, 13, 37, 21)
    assert got[:5] == [instant] * 5
    assert got[5:] == [None] * 6
    assert df.select(parse_iso_utc(F.col("t"))).collect()[-1][0] == instant


@pytest.mark.parametrize("when,route,seq,text", [
    (dt.datetime(1970, 1, 1), 0, 0, "13814000-1dd2-11b2-8000-010000000000"),
    (dt.datetime(2024, 1, 1, 0, 2, 6), 0, 0, "ffe69300-a838-11ee-8000-010000000000"),
    (dt.datetime(2024, 1, 1, 0, 2, 7), 0, 0, "007f2980-a839-11ee-8000-010000000000"),
    (dt.datetime(2024, 2, 29, 23, 59, 59, 999999), 16383, 1099511627775, "a5957ff6-d75e-11ee-bfff-01ffffffffff"),
])
def test_time_uuid_fixtures(spark, when, route, seq, text):
    df = spark.createDataFrame([(when, route, seq)], "ts timestamp, route int, seq long")
    row = df.select(time_uuid(F.col("ts"), F.col("route"), F.col("seq")).alias("k")).first()
    assert row["k"] == text
    assert df.select(uuid_instant(F.lit(text))).first()[0] == when
    u = uuidlib.UUID(text)
    assert u.version == 1 and u.clock_seq == route and u.node == seq | (1 << 40)


def test_time_uuid_rejects_colliding_inputs(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1 << 14, 0)], "ts timestamp, route int, seq long")
    with pytest.raises(Exception):
        df.select(time_uuid(F.col("ts"), F.col("route"), F.col("seq"))).collect()


def test_tagging_keeps_payload_bytes(spark):
    # payloads invented for the test: empty, missing, apostrophe, non-ASCII
    words = ["A", "", None, "it's", "né 日本"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    out = [r[0] for r in df.select(tagged(F.col("word"), "exclaim1")).collect()]
    assert out == ["A!! exclaim1", "!! exclaim1", "null!! exclaim1", "it's!! exclaim1", "né 日本!! exclaim1"]


@pytest.mark.parametrize("value,payload,tags", [
    ("C!! exclaim2!! exclaim3", "C", ["exclaim2", "exclaim3"]),
    ("x!!exclaim1", "x!!exclaim1", []),
    ("!! exclaim1", "", ["exclaim1"]),
    ("a!! b!!  c!! d", "a!! b!!  c", ["d"]),
    (None, None, None),
])
def test_tag_chain(spark, value, payload, tags):
    df = spark.createDataFrame([(value,)], "v string")
    row = df.select(strip_tags(F.col("v")), tag_list(F.col("v"))).first()
    assert row[0] == payload and row[1] == tags


def test_saver_row_edges(spark):
    # tuples invented for the test
    rows = [(1, None, None, dt.datetime(2026, 3, 4)), (2, "it's", "", dt.datetime(2026, 3, 4))]
    df = spark.createDataFrame(rows, "tuple_id long, word string, date string, ts timestamp")
    out = {r["tuple_id"]: r for r in saver_row(df, "Saver", F.col("ts"), F.lit(0), F.col("tuple_id"), "h").collect()}
    assert out[1]["processtime"] == "no time" and out[1]["value"] == "null"
    assert out[2]["processtime"] == "" and out[2]["value"] == "it's"


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1, max_value=5), st.integers(min_value=0, max_value=1000))
def test_draws_do_not_depend_on_partitioning(spark, parts, seed):
    df = spark.range(200).repartition(parts)
    a = sorted(df.select("id", seeded_index(seed, 5, F.col("id")).alias("d")).collect())
    b = sorted(spark.range(200).select("id", seeded_index(seed, 5, F.col("id")).alias("d")).collect())
    assert a == b


@pytest.mark.parametrize("zone,instant,text", [
    ("Asia/Tokyo", "2026-03-04 13:37:21", "Wed Mar 04 22:37:21 JST 2026"),
    ("Pacific/Auckland", "2026-03-04 13:37:21", "Thu Mar 05 02:37:21 NZDT 2026"),
    ("Pacific/Auckland", "2026-07-04 13:37:21", "Sun Jul 05 01:37:21 NZST 2026"),
])
def test_bucket_text_in_any_zone(spark, zone, instant, text):
    row = spark.range(1).select(timetext.bucket_text(F.to_timestamp(F.lit(instant)), zone).alias("text"),
                                timetext.zone_name_at(F.to_timestamp(F.lit(instant)), F.lit(zone), [zone]).alias("name")).first()
    assert (row.text, row.name) == (text, text.split()[4])


def test_texts_that_end_in_a_line_break_are_no_dates_or_keys(spark):
    row = spark.range(1).select(timetext.parse_date_text(F.lit("Wed Mar 04 13:37:21 UTC 2026\n")),
                                timetext.parse_iso_utc(F.lit("2026-03-04T13:37:21Z\n")),
                                timeuuid.uuid_instant(F.lit("13814000-1dd2-11b2-8000-010000000000\n"))).first()
    assert tuple(row) == (None, None, None)
