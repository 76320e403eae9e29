"""Physical plans: filters reach the scan, reloads prune months, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from daymark.feeds import SESSIONS
from daymark.functions.columns import on_day
from daymark.plans import erasure, jobs
from daymark.plans import warehouse as W
from daymark.sources.landing import with_file_date
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ANALYTIC = [
    "daily_campaign_sales", "daily_campaign_traffic", "first_touch_revenue", "recompute_repeat_flags",
    "top_users_by_sessions", "campaign_traffic_rollup", "feed_quality_profile", "parse_session_lines",
    "check_landing_headers", "order_amount_percentiles",
]


@pytest.mark.parametrize("name", ANALYTIC)
def test_no_python_in_analytic_plans(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(jobs.top_users_by_sessions(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_dedupe_keeps_one_row_per_key_before_the_shuffle(spark):
    plan = plan_of(jobs.dedupe_sessions_latest(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reload_scans_one_month_and_pushes_the_day(spark):
    wh = W.prepare_warehouse(spark, W.new_warehouse(spark, "plan"))
    name = wh.table(SESSIONS.table)
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/session_feed.parquet")
    rows = feed.where(F.col("created_at").isNotNull()).select(
        *SESSIONS.columns, (F.year("created_at") * 100 + F.month("created_at")).alias("year_month"), "file_date",
        F.localtimestamp().alias("ingestion_date"),
    )
    W.append(spark, rows, name)
    existing = spark.table(name).where(F.col("year_month").isin([202404])).where(on_day("created_at", "2024-04-10"))
    plan = plan_of(existing)
    assert "PartitionFilters: [isnotnull(year_month" in plan and "202404" in plan
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scans_read_only_the_columns_they_need(spark):
    plan = plan_of(jobs.distinct_traffic_sources(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<utm_source:string>" in plan
    plan = plan_of(jobs.late_session_report(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<website_session_id:double,created_at:timestamp_ntz,file_date:date>" in plan


def test_scores_come_from_features_stored_once(spark):
    plan = plan_of(jobs.predict_session_conversion(spark, data_dir("sf0.001")))
    assert "session_feed" not in plan and "order_feed" not in plan and "Exchange" not in plan


def test_erasing_moves_each_row_once(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/session_feed.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = plan_of(erasure.marked(feed, feed.select("user_id").limit(5), feed.select("website_session_id").limit(5)))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    moved = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning(")]
    keys = [line for line in moved if "website_session_id" in line]
    assert len(moved) == 4 and len(keys) == 2
    assert "isnull(user_id" in plan and "isnotnull(user_id" in plan


def test_file_dates_are_taken_without_a_pattern_search(spark, tmp_path):
    for folder in ("2024-07-01", "file_date=2024-07-02"):
        spark.range(2).write.parquet(f"{tmp_path}/{folder}")
    rows = with_file_date(spark.read.parquet(f"{tmp_path}/2024-07-01", f"{tmp_path}/file_date=2024-07-02"))
    assert sorted(str(r.file_date) for r in rows.collect()) == ["2024-07-01"] * 2 + ["2024-07-02"] * 2
    assert "regexp" not in plan_of(rows)
