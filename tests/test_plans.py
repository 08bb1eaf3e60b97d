"""Physical plans: no Cartesian products, no row-at-a-time Python UDFs, no single-task fact windows."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tidemark.plans import  quotes, research

# Global windows allowed only over tables bounded by the calendar (one row per minute here).
BOUNDED_GLOBAL = {"visits_with_latest_control"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_tick_scan_reads_two_columns(spark, data_dir):
    plan = _plan(quotes.clean_ticks(spark, os.path.join(data_dir, "sf0.01")))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_daily_scan_prunes_and_pushes(spark, data_dir):
    plan = _plan(research.moving_average_close(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(adjust_type), EqualTo(adjust_type,0)]" in plan
    assert "amount" not in plan.split("ReadSchema:")[1].split("\n")[0]
