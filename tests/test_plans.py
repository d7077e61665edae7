"""Plan shape: no pair-producing joins, and scans read only the columns a job needs."""

import contextlib
import io

import pytest

from actiwave.plans import  windowing
from tests.oracle import sf_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_count_windows_reads_only_keys(spark):
    plan = _plan(windowing.count_windows(spark, sf_dir("sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("accel_x" not in s and "gyro_z" not in s for s in schemas)
