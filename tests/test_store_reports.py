"""Store-log jobs against their DuckDB reference queries, on regular and odd tables."""

from __future__ import annotations

import pytest

from bucketeer.plans import store_jobs
from tests.compare import assert_same, duck

CASES = [
    ("keyed_upsert_rows", "KEYED_UPSERT_SQL"),
    ("key_conflict_report", "KEY_CONFLICT_REPORT_SQL"),
    ("bucket_row_counts", "BUCKET_ROW_COUNTS_SQL"),
    ("per_minute_throughput", "PER_MINUTE_THROUGHPUT_SQL"),
    ("throughput_spike_detection", "THROUGHPUT_SPIKE_DETECTION_SQL"),
    ("hot_bucket_detection", "HOT_BUCKET_DETECTION_SQL"),
    ("newest_rows_per_bucket", "NEWEST_ROWS_PER_BUCKET_SQL"),
    ("saver_balance_audit", "SAVER_BALANCE_AUDIT_SQL"),
    ("store_day_manifest", "STORE_DAY_MANIFEST_SQL"),
    ("host_activity_summary", "HOST_ACTIVITY_SUMMARY_SQL"),
    ("late_write_report", "LATE_WRITE_REPORT_SQL"),
    ("save_latency_by_saver", "SAVE_LATENCY_BY_SAVER_SQL"),
    ("bucket_uuid_mismatch", "BUCKET_UUID_MISMATCH_SQL"),
    ("stored_time_parse", "STORED_TIME_PARSE_SQL"),
    ("time_uuid_decode", "TIME_UUID_DECODE_SQL"),
    ("tag_chain_parse", "TAG_CHAIN_PARSE_SQL"),
    ("route_conformance_audit", "ROUTE_CONFORMANCE_AUDIT_SQL"),
    ("top_payloads_per_day", "TOP_PAYLOADS_PER_DAY_SQL"),
    ("delivery_reconciliation", "DELIVERY_RECONCILIATION_SQL"),
    ("bucket_rank", "BUCKET_RANK_SQL"),
    ("time_range_read", "TIME_RANGE_READ_SQL"),
    ("bucket_zone_split", "BUCKET_ZONE_SPLIT_SQL"),
    ("host_clock_skew", "HOST_CLOCK_SKEW_SQL"),
    ("saver_retry_chains", "SAVER_RETRY_CHAINS_SQL"),
    ("host_zone_audit", "HOST_ZONE_AUDIT_SQL"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    n = assert_same(getattr(store_jobs, job)(spark, tables_dir), duck(tables_dir), getattr(store_jobs, sql))
    assert n >= 0
