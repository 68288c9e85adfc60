"""Worker-log and declared-graph jobs against DuckDB reference queries."""

from __future__ import annotations

import pytest

from bucketeer.plans import log_jobs, topology_jobs
from tests.compare import assert_same, duck

CASES = [
    (log_jobs, "failures_per_rack", "FAILURES_PER_RACK_SQL"),
    (log_jobs, "write_failure_summary", "WRITE_FAILURE_SUMMARY_SQL"),
    (log_jobs, "log_emit_extraction", "LOG_EMIT_EXTRACTION_SQL"),
    (log_jobs, "task_session_lifecycle", "TASK_SESSION_LIFECYCLE_SQL"),
    (log_jobs, "worker_log_events", "WORKER_LOG_EVENTS_SQL"),
    (log_jobs, "stage_emit_rate", "STAGE_EMIT_RATE_SQL"),
    (log_jobs, "saver_write_outcomes", "SAVER_WRITE_OUTCOMES_SQL"),
    (topology_jobs, "route_catalog", "ROUTE_CATALOG_SQL"),
    (topology_jobs, "topology_rows_per_tuple", "TOPOLOGY_ROWS_PER_TUPLE_SQL"),
    (topology_jobs, "topology_task_totals", "TOPOLOGY_TASK_TOTALS_SQL"),
    (topology_jobs, "topology_validation", "TOPOLOGY_VALIDATION_SQL"),
    (topology_jobs, "topology_apply", "TOPOLOGY_APPLY_SQL"),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, which, module, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(getattr(module, job)(spark, tables_dir), duck(tables_dir), getattr(module, sql))


def test_standard_graph_routes(spark, small_dir):
    rows = {tuple(r["path"]): r["tag_suffix"] for r in topology_jobs.route_catalog(spark, small_dir)
            .filter("topology = 'exclamation'").collect()}
    assert rows == {
        ("sentence", "exclaim1", "Saver"): "!! exclaim1",
        ("sentence", "exclaim1", "Saver3"): "!! exclaim1",
        ("word", "exclaim2", "Saver3"): "!! exclaim2",
        ("word", "exclaim2", "exclaim3", "Saver2"): "!! exclaim2!! exclaim3",
    }
