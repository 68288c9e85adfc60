"""The command line lists jobs and runs one into a folder."""

from __future__ import annotations

import os

from bucketeer.__main__ import jobs, main
from bucketeer.session import fresh_folder


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "hot_bucket_detection:" in out and "full_pipeline:" in out
    assert len(jobs()) >= 75


def test_runs_a_job_into_a_folder(spark, tiny_dir):
    target = fresh_folder(spark, "cli")
    assert main(["run", "bucket_row_counts", tiny_dir, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
    assert main(["run", "no_such_job", tiny_dir]) == 2
    assert os.path.isdir(target)
