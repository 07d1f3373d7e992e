"""Shared fixtures: one local Spark session, the test-table folder, result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("fleetscope-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetscope-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's output."""
    return tempfile.mkdtemp(prefix="fleetscope-test-")


def norm(v, digits: int = 6):
    """Comparable form of a result value: floats to ``digits`` significant digits, rows to tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _coarse(v):
    """Sort form: floats coarsened so that near-equal values sort alike."""
    if isinstance(v, float):
        return ("f", float(f"{v:.4g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    return ("v", repr(v))


def sort_key(row):
    exact = tuple((x is None, repr(x)) for x in row if not isinstance(x, (float, tuple)))
    return exact + tuple(_coarse(x) for x in row)


def normalised_rows(rows, digits: int = 12):
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=sort_key)


def close(a, b, rel: float = 1e-7) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, columns, digits: int = 12):
    g = normalised_rows(got, digits)
    w = normalised_rows(want, digits)
    bad = [(x, y) for x, y in zip(g, w) if not close(x, y)]
    if len(g) != len(w) or bad:
        raise AssertionError(
            f"{len(g)} rows vs {len(w)} expected; columns {columns}\n"
            f"first differences (result, expected): {bad[:3]}"
        )
