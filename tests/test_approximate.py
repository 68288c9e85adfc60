"""Queries without an exact result: checked against exact counts, ranks, or held-out data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bucketeer.operators import store_reports
from bucketeer.plans import store_jobs, tuple_jobs
from bucketeer.plans.sql_parts import LWW_CTE, parse_text_sql, saved_at_sql
from bucketeer.sources.tables import saver_writes
from tests.compare import duck


def test_heavy_buckets_within_error(spark, small_dir):
    con = duck(small_dir)
    n = con.execute("SELECT count(*) FROM saver_writes").fetchall()[0][0]
    exact = dict(con.execute("SELECT minute, count(*) FROM saver_writes GROUP BY minute").fetchall())
    got = {r["minute"]: r["est_rows"] for r in store_jobs.heavy_buckets_approx(spark, small_dir).collect()}
    for minute, count in exact.items():
        if count >= 0.01 * n:
            assert minute in got
        if count < 0.005 * n:
            assert minute not in got
    for minute, est in got.items():
        assert abs(est - exact[minute]) <= 0.001 * n


def test_heavy_buckets_with_few_counters_keeps_bounds(spark, small_dir):
    # a tiny summary forces the decrement step; the error bound N / (counters + 1) must still hold
    writes = saver_writes(spark, small_dir).repartition(3)
    n = writes.count()
    counters = 50
    exact = {r["minute"]: r["c"] for r in writes.groupBy("minute").agg(F.count("*").alias("c")).collect()}
    got = store_reports.heavy_buckets(writes, counters=counters, report_share=0.0)
    for r in got.collect():
        assert exact[r["minute"]] - n / (counters + 1) <= r["est_rows"] <= exact[r["minute"]]


def test_latency_quantiles_rank_error(spark, small_dir):
    con = duck(small_dir)
    sql = LWW_CTE + f"""
    , s AS (SELECT saverid, {saved_at_sql()} AS saved_at, {parse_text_sql('processtime')} AS pt FROM lww)
    SELECT saverid, CAST(saved_at AS DATE) AS day, (epoch_us(saved_at) - epoch_us(pt)) / 1e6 AS latency
    FROM s WHERE saved_at IS NOT NULL AND pt IS NOT NULL"""
    groups: dict = {}
    for saver, day, latency in con.execute(sql).fetchall():
        groups.setdefault((saver, day), []).append(latency)
    got = store_jobs.save_latency_quantiles_approx(spark, small_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["saverid"], r["day"])]
        assert r["row_count"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            at_or_below = sum(1 for v in values if v <= r[col] + 1e-9)
            assert abs(at_or_below - q * len(values)) <= 0.01 * len(values) + 1


def test_forecast_is_close_on_a_held_out_day(spark, small_dir):
    hourly = store_reports.hourly_keys(saver_writes(spark, small_dir))
    last_day = hourly.select(F.max(F.to_date("hour"))).first()[0]
    held_out = last_day - dt.timedelta(days=1)
    history = hourly.filter(F.to_date("hour") < F.lit(held_out))
    forecast = store_reports.hourly_load_forecast(history)
    actual = hourly.filter(F.to_date("hour") == F.lit(held_out))
    joined = forecast.join(actual, (forecast.saverid == actual.saverid) & (forecast.forecast_hour == actual.hour), "left")
    errors = joined.select(F.abs(F.col("forecast_rows") - F.coalesce("rows", F.lit(0))).alias("e"),
                           F.coalesce("rows", F.lit(0)).alias("a")).collect()
    assert len(errors) == 24 * forecast.select("saverid").distinct().count()
    # The history holds a day with a burst, which a mean would spread over the forecast.
    assert sum(r["e"] for r in errors) < 0.2 * sum(r["a"] for r in errors)


def test_provenance_host(spark, small_dir):
    given = tuple_jobs.provenance(spark, small_dir, host="h-1/10.0.0.1")
    assert given.filter(F.col("host") != "h-1/10.0.0.1").count() == 0
    looked_up = tuple_jobs.provenance(spark, small_dir)
    assert looked_up.filter(F.col("host").isNull()).count() == 0
    assert looked_up.filter(F.col("saverid") != "Saver3").count() == 0
