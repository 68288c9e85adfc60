"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["saver_writes", "emitted_tuples", "worker_log", "tuple_trace", "worker_hosts", "topology_edges"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    return v


def _split(row: tuple) -> tuple[tuple, tuple]:
    key = tuple(x for x in row if not isinstance(x, float))
    floats = tuple(x for x in row if isinstance(x, float))
    return key, floats


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9) for x, y in zip(a, b))


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, con, sql: str) -> int:
    expected = con.execute(sql).df()
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a, b = rows(got, cols), rows(expected, cols)
    if a != b and len(a) == len(b):
        # same rows up to float rounding: pair rows by their other columns
        ka = sorted((_split(r) for r in a), key=repr)
        kb = sorted((_split(r) for r in b), key=repr)
        if all(x[0] == y[0] and _close(x[1], y[1]) for x, y in zip(ka, kb)):
            return len(a)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:5]
        only_b = [r for r in b if r not in sa][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; only in result {only_a}; only expected {only_b}")
    return len(a)
