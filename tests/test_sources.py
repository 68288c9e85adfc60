"""Readers with explicit schemas: drifted column types fail, missing columns read as null."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bucketeer.session import fresh_folder
from bucketeer.sources.tables import saver_writes


def test_drifted_type_fails_and_missing_column_is_null(spark):
    drifted = fresh_folder(spark, "drift")
    os.makedirs(drifted)
    # a write-time column landed as text, made up for the test
    pq.write_table(pa.table({"minute": ["m"], "writetime": ["not a number"]}),
                   os.path.join(drifted, "saver_writes.parquet"))
    with pytest.raises(Exception):
        saver_writes(spark, drifted).collect()

    partial = fresh_folder(spark, "partial")
    os.makedirs(partial)
    pq.write_table(pa.table({"minute": ["m"], "writetime": pa.array([1], pa.int64())}),
                   os.path.join(partial, "saver_writes.parquet"))
    row = saver_writes(spark, partial).first()
    assert row["minute"] == "m" and row["writetime"] == 1 and row["value"] is None
