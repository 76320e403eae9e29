"""Properties of the row operations, time-zone independence and failing loads."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daymark.feeds import SESSIONS
from daymark.operators.changes import keep_unless
from daymark.operators.merge import merge_on_condition, merge_upsert
from daymark.plans import jobs
from daymark.plans import loaders as L
from daymark.plans import warehouse as W
from daymark.sources.landing import FolderLanding
from tests.conftest import data_dir

keys = st.lists(st.integers(0, 6), unique=True, max_size=6)
values = st.one_of(st.none(), st.text(alphabet="ab ", max_size=2))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(target=st.dictionaries(st.integers(0, 6), values, max_size=6), source=st.dictionaries(st.integers(0, 6), values, max_size=6))
def test_upsert_takes_every_source_value_and_keeps_the_rest(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "k int, v string")
    s = spark.createDataFrame(list(source.items()), "k int, v string")
    expected = {**target, **source}
    got = dict(tuple(r) for r in merge_upsert(t, s, ["k"]).collect())
    assert got == expected
    again = dict(tuple(r) for r in merge_upsert(merge_upsert(t, s, ["k"]), s, ["k"]).collect())
    assert again == expected
    cond = dict(tuple(r) for r in merge_on_condition(t, s, "tgt.k = src.k").collect())
    assert cond == expected


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 9)), max_size=12))
def test_delete_keeps_rows_where_the_predicate_is_false_or_null(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    got = sorted((tuple(r) for r in keep_unless(df, "a > 2").collect()), key=str)
    assert got == sorted((r for r in rows if r[0] is None or not r[0] > 2), key=str)


def test_metrics_do_not_depend_on_the_session_time_zone(spark):
    root = data_dir("sf0.001")
    before = sorted((tuple(r) for r in jobs.daily_campaign_sales(spark, root).collect()), key=str)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = sorted((tuple(r) for r in jobs.daily_campaign_sales(spark, root).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert other == before


def test_header_check_fails_the_load_logs_and_leaves_the_table(spark):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(landing, "website_sessions", "2024-01-31")
    os.makedirs(folder)
    with open(os.path.join(folder, "sessions.csv"), "w") as fh:
        fh.write("session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer\n")
        fh.write("1,2024-01-31 10:00:00,1,0,a,b,c,d,e\n")
    wh = W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))
    lenient = FolderLanding(spark, SESSIONS, landing)
    strict = FolderLanding(spark, SESSIONS, landing, check_header=True)
    L.load_fact_day(spark, wh, SESSIONS, lenient, "2024-01-31", by="file_date")
    assert spark.table(wh.table("sessions_staging")).count() == 1
    with pytest.raises(Exception):
        L.load_fact_day(spark, wh, SESSIONS, strict, "2024-01-31", by="file_date")
    assert spark.table(wh.table("sessions_staging")).count() == 1
    assert spark.table(wh.table("logs")).where("functionName = 'read_file'").count() == 1


def test_nights_need_no_product_file(spark):
    root = data_dir("sf0.001")
    product_days = set(jobs.Tables(spark, root).landing(jobs.PRODUCTS).present_days())
    session_days = jobs.Tables(spark, root).landing(jobs.SESSIONS).present_days()
    day = next(d for d in reversed(session_days) if d not in product_days)
    assert jobs.nightly_refresh(spark, root, day=day).count() > 0


@pytest.mark.parametrize("missing", ["sessions", "orders"])
def test_nightly_chain_stops_at_a_missing_fact_file(spark, missing):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    wh = W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))
    landings = {f.label: t.landing(f) for f in (jobs.SESSIONS, jobs.ORDERS, jobs.PRODUCTS)}
    landings[missing] = FolderLanding(spark, jobs.SESSIONS if missing == "sessions" else jobs.ORDERS, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with pytest.raises(jobs.MissingLandingFile):
        jobs.refresh_day(spark, wh, landings, "2024-10-30", "jdbc:derby:memory:unused;create=true")
    assert spark.table(wh.table("logs")).where(f"source = '{missing}'").count() == 1
