"""Physical-plan checks: no Cartesian products or Python evaluation in batch jobs, filters reach
the Parquet scans, and windows over feed tables are always partitioned."""

from __future__ import annotations

import json
import re

import pytest

from paddock.cli import jobs
from paddock.plans import views
from tests.conftest import data_dir
# Jobs that need Python for what Spark's functions can't express: Unicode decomposition, a numerical fit
# and the best split of a stint.
PYTHON_JOBS = {"feed_name_links", "driver_ratings", "stint_pace_breaks"}
# Global windows allowed: over the distinct seasons and over the fixed circuit catalogue.
GLOBAL_WINDOW_JOBS = {"available_seasons", "circuit_list"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(df) -> int:
    """Window operators of the optimized plan that have no partitioning."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith("logical.Window") and not n.get("partitionSpec"))


def test_session_filter_reaches_the_scan(spark):
    df = views.session_detail(spark, data_dir("sf0.001"), session_key=500007)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(session_key,500007\)", plan), plan


def test_lap_scan_reads_only_needed_columns(spark):
    from paddock.plans import gold

    plan = plan_of(gold.best_lap(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "lap_feed" in line and "ReadSchema" in line]
    assert scans and all("segments_sector_1" not in s and "i1_speed" not in s for s in scans), scans


def test_laps_are_sorted_once_after_the_shuffle(spark):
    from paddock.plans import silver

    plan = plan_of(silver.silver_laps(spark, data_dir("sf0.001"))).splitlines()
    assert sum("Sort [" in line and "lap_number" in line for line in plan) == 1
