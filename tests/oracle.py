"""Compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sensor_samples", "activity_intervals", "activity_groups", "file_listing", "subject_recordings",
    "signal_records", "window_features", "monitor_requests", "model_trials", "model_versions",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.floating,)):
        return _norm(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf, columns: list[str] | None = None, digits: int = 6) -> list[tuple]:
    pdf = pd.DataFrame([tuple(r) for r in sdf.collect()], columns=sdf.columns, dtype=object)
    return rows(pdf, columns or sdf.columns, digits)


def assert_same(sdf, con, sql: str, digits: int = 6, ignore: tuple[str, ...] = ()):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = pd.DataFrame(cur.fetchall(), columns=names, dtype=object)
    columns = [c for c in sdf.columns if c not in ignore]
    assert names == list(sdf.columns), (names, sdf.columns)
    got = spark_rows(sdf, columns, digits)
    want = rows(expected, columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got: {g}\nwant: {w}"
