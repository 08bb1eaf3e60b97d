"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from tidemark.session import LOCAL_CONF


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("tidemark-tests")
    for key, value in LOCAL_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="tidemark-tests-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def normalize(value, in_map=False):
    """Comparable form of a cell: numbers rounded to 9 significant digits, NaN as None.

    A map becomes its sorted (key, value) pairs; a struct held in a map (a
    dict on one side, a row on the other) becomes the tuple of its values.
    """
    if value is None:
        return None
    if isinstance(value, dict):
        if in_map:
            return tuple(normalize(v) for v in value.values())
        return tuple(sorted((k, normalize(v, True)) for k, v in value.items()))
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return normalize(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float, Decimal)):
        f = float(value)
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(records):
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
