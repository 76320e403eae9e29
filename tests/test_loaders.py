"""Loads on small hand-made landing files: upserts, day replacement, reruns, failures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from daymark.feeds import PRODUCTS, SESSIONS
from daymark.operators.merge import MergeCardinalityError, merge_on_condition
from daymark.plans import loaders as L
from daymark.plans import warehouse as W
from daymark.sources.landing import FolderLanding, MissingLandingFile

SESSION_HEADER = (
    "website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer"
)


def write_file(root: str, folder: str, day: str, name: str, text: str) -> None:
    path = os.path.join(root, folder, day)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w") as fh:
        fh.write(text)


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def wh(spark):
    return W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))


def ids(spark, wh, table="sessions_staging"):
    return sorted(int(r[0]) for r in spark.table(wh.table(table)).select("website_session_id").collect())


def test_type1_upsert_keeps_absent_keys_and_takes_source_nulls(spark, wh, landing):
    write_file(landing, "products", "2023-09-01", "products.csv",
               "product_Id,created_at,product_name\n1,2023-05-01,Kettle\n2,2023-06-01,Toaster\n3,2023-07-01 09:30:00,Blender\n")
    write_file(landing, "products", "2023-09-02", "products.csv",
               "product_Id,created_at,product_name\n2,2023-08-01,Toaster XL\n3,2023-07-01,\n"
               "4,2023-08-01,Mixer\n4,2023-09-01,Mixer Pro\n,2023-09-01,No key\n")
    src = FolderLanding(spark, PRODUCTS, landing)
    first = dt.datetime(2023, 9, 1, 1, 0, 0)
    L.load_products_day(spark, wh, src, "2023-09-01", clock=first)
    for _ in range(2):
        result = L.load_products_day(spark, wh, src, "2023-09-02", clock=dt.datetime(2023, 9, 2, 1, 0, 0))
    rows = {r.product_Id: r for r in spark.table(wh.table("products")).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].product_name, rows[1].ingestion_date) == ("Kettle", first)
    assert (rows[2].created_at, rows[2].product_name) == (dt.date(2023, 8, 1), "Toaster XL")
    assert rows[3].created_at == dt.date(2023, 7, 1) and rows[3].product_name is None
    assert (rows[4].created_at, rows[4].product_name) == (dt.date(2023, 9, 1), "Mixer Pro")
    assert result.rejects.count() == 1


def test_partitioned_dimension_moves_rows_and_drops_emptied_partitions(spark, landing):
    wh = W.new_warehouse(spark, "test")
    W.prepare_warehouse(spark, wh, products_partition="created_at")
    write_file(landing, "products", "2023-09-01", "products.csv",
               "product_Id,created_at,product_name\n1,2023-05-01,Kettle\n2,2023-06-01,Toaster\n")
    write_file(landing, "products", "2023-09-02", "products.csv", "product_Id,created_at,product_name\n2,2023-08-01,Toaster XL\n")
    src = FolderLanding(spark, PRODUCTS, landing)
    L.load_products_day(spark, wh, src, "2023-09-01")
    L.load_products_day(spark, wh, src, "2023-09-02")
    name = wh.table("products")
    assert sorted(str(v) for v in W.list_partitions(spark, name)) == ["2023-05-01", "2023-08-01"]
    assert spark.table(name).count() == 2


SESSION_FILE_A = (
    SESSION_HEADER + "\n"
    "1,2024-01-31 00:00:00,10,0,search,brand,ad_1,mobile,https://search.example\n"
    "2,2024-01-31 23:59:59,11,0,,,,desktop,\n"
    "3,2024-02-01 00:00:00,10,1,email,promo,ad_2,mobile,\n"
    "4,not-a-time,12,0,NULL,NULL,NULL,desktop,NULL\n"
)
SESSION_FILE_B = SESSION_HEADER + "\n5,2024-02-01 08:00:00,11,1,social,promo,ad_2,desktop,https://social.example\n"


@pytest.mark.parametrize(
    "by,after_a,after_b",
    [("event_date", [1, 2], [1, 2, 5]), ("file_date", [1, 2, 3, 4], [1, 2, 3, 4, 5])],
)
def test_reloading_a_day(spark, wh, landing, by, after_a, after_b):
    write_file(landing, "website_sessions", "2024-01-31", "sessions.csv", SESSION_FILE_A)
    write_file(landing, "website_sessions", "2024-02-01", "sessions.csv", SESSION_FILE_B)
    src = FolderLanding(spark, SESSIONS, landing)
    result = L.load_fact_day(spark, wh, SESSIONS, src, "2024-01-31", by=by)
    assert ids(spark, wh) == after_a
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-01-31", by=by)
    assert ids(spark, wh) == after_a
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-02-01", by=by)
    assert ids(spark, wh) == after_b
    if by == "event_date":
        reasons = sorted(r.reject_reason for r in result.rejects.collect())
        assert reasons == ["null_time", "off_day"]
    row4 = spark.table(wh.table("sessions_staging")).where("website_session_id = 4").collect()
    if row4:
        assert row4[0].utm_source == "NULL"


def test_header_only_file_clears_its_day_and_empty_month(spark, wh, landing):
    write_file(landing, "website_sessions", "2024-01-31", "sessions.csv", SESSION_FILE_A)
    src = FolderLanding(spark, SESSIONS, landing)
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-01-31")
    assert W.list_partitions(spark, wh.table("sessions_staging")) == [202401]
    empty = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_file(empty, "website_sessions", "2024-01-31", "sessions.csv", SESSION_HEADER + "\n")
    L.load_fact_day(spark, wh, SESSIONS, FolderLanding(spark, SESSIONS, empty), "2024-01-31")
    assert spark.table(wh.table("sessions_staging")).count() == 0
    assert W.list_partitions(spark, wh.table("sessions_staging")) == []


def test_missing_file_logs_one_row_raises_and_leaves_target(spark, wh, landing):
    write_file(landing, "website_sessions", "2024-01-31", "sessions.csv", SESSION_FILE_A)
    src = FolderLanding(spark, SESSIONS, landing)
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-01-31")
    before = ids(spark, wh)
    with pytest.raises(MissingLandingFile):
        L.load_fact_day(spark, wh, SESSIONS, src, "2024-03-05")
    assert ids(spark, wh) == before
    log = spark.table(wh.table("logs")).collect()
    assert len(log) == 1
    row = log[0]
    assert (row.notebookName, row.functionName, row.source, row.target) == (
        "ingest_sessions_file", "read_file", "sessions", "sessions_staging")
    assert "2024-03-05" in row.remarks
    assert len(row.eventTime) == 8


def test_other_months_keep_their_files(spark, wh, landing):
    rows = []
    for month in (1, 2, 3):
        day = f"2024-0{month}-10"
        write_file(landing, "website_sessions", day, "sessions.csv",
                   SESSION_HEADER + f"\n{month},{day} 10:00:00,1,0,a,b,c,d,e\n")
        rows.append(day)
    src = FolderLanding(spark, SESSIONS, landing)
    L.backfill_fact(spark, wh, SESSIONS, src, "2024-01-10", "2024-03-10")
    name = wh.table("sessions_staging")

    def files():
        return spark.table(name).select(F.input_file_name().alias("f")).distinct().collect()

    before = {r.f for r in files() if "202401" in r.f or "202403" in r.f}
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-02-10")
    L.load_fact_day(spark, wh, SESSIONS, src, "2024-02-10")
    after = {r.f for r in files() if "202401" in r.f or "202403" in r.f}
    assert before == after and len(before) == 2
    assert ids(spark, wh) == [1, 2, 3]
    failures = spark.table(wh.table("logs")).count()
    assert failures == 61 - 3


def test_backfill_equals_daily_loads(spark, landing):
    days = ["2024-01-30", "2024-01-31", "2024-02-01"]
    for i, day in enumerate(days):
        late = f"{100 + i},{days[max(0, i - 1)]} 12:00:00,1,0,x,y,z,mobile,\n" if i else ""
        write_file(landing, "website_sessions", day, "sessions.csv",
                   SESSION_HEADER + f"\n{i},{day} 01:00:00,1,0,a,b,c,d,e\n{i},{day} 01:00:00,1,0,a,b,c,d,e\n" + late)
    src = FolderLanding(spark, SESSIONS, landing)
    daily = W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))
    for day in days:
        L.load_fact_day(spark, daily, SESSIONS, src, day)
    once = W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))
    L.backfill_fact(spark, once, SESSIONS, src, days[0], days[-1])
    cols = [c for c in spark.table(daily.table("sessions_staging")).columns if c != "ingestion_date"]
    a = sorted(spark.table(daily.table("sessions_staging")).select(*cols).collect())
    b = sorted(spark.table(once.table("sessions_staging")).select(*cols).collect())
    assert a == b and len(a) == 6
    L.backfill_fact(spark, once, SESSIONS, src, days[0], days[-1])
    L.load_fact_day(spark, once, SESSIONS, src, days[1])
    again = sorted(spark.table(once.table("sessions_staging")).select(*cols).collect())
    assert again == a


def test_bare_merge_rejects_two_source_rows_for_one_target(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(MergeCardinalityError):
        merge_on_condition(target, source, "tgt.k = src.k")


def test_merge_adds_source_columns_and_keeps_target_only_ones(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep"), (2, "b", "keep")], "k int, v string, t string")
    source = spark.createDataFrame([(2, None, 9), (3, "c", 7)], "k int, v string, extra int")
    out = sorted(merge_on_condition(target, source, "tgt.k = src.k").collect())
    assert [tuple(r) for r in out] == [
        (1, "a", "keep", None), (2, None, "keep", 9), (2, None, "keep", 9), (3, "c", None, 7),
    ]


def test_range_merge_condition(spark):
    target = spark.createDataFrame([(1, 10), (10, 20)], "lo int, v int")
    source = spark.createDataFrame([(5, 99), (30, 1)], "lo int, v int")
    out = sorted(tuple(r) for r in merge_on_condition(target, source, "src.lo BETWEEN tgt.lo AND tgt.lo + 5").collect())
    assert out == [(5, 99), (10, 20), (30, 1)]


def _fact_with_days(spark, wh, landing, days, users):
    for i, day in enumerate(days):
        user = users[i % len(users)]
        user_text = "" if user is None else str(user)
        write_file(landing, "website_sessions", day, "sessions.csv",
                   SESSION_HEADER + f"\n{i},{day} 09:00:00,{user_text},0,a,b,c,d,e\n")
    src = FolderLanding(spark, SESSIONS, landing)
    for day in days:
        L.load_fact_day(spark, wh, SESSIONS, src, day)
    return wh.table("sessions_staging")


def _files_per_month(spark, name):
    rows = spark.table(name).select("year_month", F.input_file_name().alias("f")).distinct().collect()
    out = {}
    for r in rows:
        out.setdefault(r.year_month, set()).add(r.f)
    return out


def test_compaction_caps_files_per_month_and_keeps_rows(spark, wh, landing):
    days = [f"2024-01-{d:02d}" for d in range(1, 15)] + [f"2024-02-{d:02d}" for d in range(1, 4)]
    name = _fact_with_days(spark, wh, landing, days, [1, 2])
    before = sorted(tuple(r) for r in spark.table(name).collect())
    assert len(_files_per_month(spark, name)[202401]) == 14
    W.compact_partitions(spark, name, max_files=3)
    files = _files_per_month(spark, name)
    assert all(len(f) <= 3 for f in files.values())
    assert sorted(tuple(r) for r in spark.table(name).collect()) == before


def test_purge_rewrites_only_partitions_holding_the_users(spark, wh, landing):
    days = ["2024-01-05", "2024-02-05", "2024-02-06", "2024-03-05"]
    name = _fact_with_days(spark, wh, landing, days, [42, 7, None, 42])
    feb_before = _files_per_month(spark, name)
    L.purge_rows(spark, name, F.col("user_id").isin([42]))
    after = spark.table(name)
    assert sorted(r.website_session_id for r in after.collect()) == [1.0, 2.0]
    assert W.list_partitions(spark, name) == [202402]
    assert _files_per_month(spark, name)[202402] == feb_before[202402]
    L.purge_rows(spark, name, F.col("user_id").isin([42]))
    assert after.count() == 2


def test_partition_overwrite_leaves_other_months(spark, wh, landing):
    days = ["2024-01-05", "2024-02-05", "2024-03-05"]
    name = _fact_with_days(spark, wh, landing, days, [1])
    before = _files_per_month(spark, name)
    batch = spark.table(name).where("year_month = 202402").withColumn("utm_source", F.lit("changed"))
    W.overwrite_partitions(spark, batch, name)
    after = _files_per_month(spark, name)
    assert after[202401] == before[202401] and after[202403] == before[202403]
    assert after[202402] != before[202402]
    assert [r.utm_source for r in spark.table(name).where("year_month = 202402").collect()] == ["changed"]


def test_partition_overwrite_refuses_tables_without_dynamic_mode(spark, wh):
    name = wh.table("plain_partitioned")
    spark.sql(f"CREATE TABLE {name} (v int, p int) USING parquet PARTITIONED BY (p)")
    with pytest.raises(ValueError):
        W.overwrite_partitions(spark, spark.createDataFrame([(1, 1)], "v int, p int"), name)


def test_append_binds_columns_by_name_and_casts(spark, wh):
    name = wh.table("orders_staging")
    row = spark.createDataFrame(
        [("2024-01-02", 202401, "10.5", 3, 1, "2024-01-02 10:00:00", 7.0, 9)],
        "file_date string, year_month int, amount string, product_Id int, user_id int, created_at string, "
        "website_session_id double, order_id long",
    ).withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    W.append(spark, row, name)
    got = spark.table(name).collect()[0]
    assert (got.order_id, got.user_id, got.product_Id, float(got.amount)) == (9, 1, 3, 10.5)
    assert got.file_date == dt.date(2024, 1, 2) and got.ingestion_date is None


def test_requested_days_without_files_are_logged_and_raised(spark, wh, landing):
    write_file(landing, "website_sessions", "2024-01-31", "sessions.csv", SESSION_FILE_A)
    src = FolderLanding(spark, SESSIONS, landing)
    rows = L.check_requested_days(spark, wh, SESSIONS, src, ["2024-01-30", "2024-01-31", "2024-02-01"])
    remarks = sorted(r.remarks for r in rows.collect())
    assert len(remarks) == 2
    assert remarks[0].endswith("2024-01-30/sessions.csv") and remarks[1].endswith("2024-02-01/sessions.csv")
    with pytest.raises(MissingLandingFile):
        L.check_requested_days(spark, wh, SESSIONS, src, ["2024-02-02"], raise_on_missing=True)
    assert spark.table(wh.table("logs")).count() == 3
    assert spark.table(wh.table("sessions_staging")).count() == 0


def test_null_safe_composite_merge_condition(spark):
    target = spark.createDataFrame([(None, 1, "old"), ("x", 1, "old"), ("x", 2, "keep")], "a string, b int, v string")
    source = spark.createDataFrame([(None, 1, "new"), ("y", 1, "add")], "a string, b int, v string")
    cond = "tgt.a <=> src.a AND tgt.b = src.b"
    out = sorted((tuple(r) for r in merge_on_condition(target, source, cond).collect()), key=str)
    assert out == sorted([(None, 1, "new"), ("x", 1, "old"), ("x", 2, "keep"), ("y", 1, "add")], key=str)
    plain = sorted((tuple(r) for r in merge_on_condition(target, source, "tgt.a = src.a AND tgt.b = src.b").collect()), key=str)
    assert (None, 1, "old") in plain and (None, 1, "new") in plain
