"""The rows that loading jobs leave behind, worked out by hand for a few invented landing rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from daymark.feeds import ORDERS, PRODUCTS, SESSIONS
from daymark.operators.dedupe import latest_sessions
from daymark.plans import jobs, loaders, metrics, models, warehouse
from tests.conftest import data_dir

MAY, JUNE, JULY = dt.date(2024, 5, 31), dt.date(2024, 6, 1), dt.date(2024, 7, 2)


def at(day, hour):
    return dt.datetime.combine(day, dt.time(hour))


def session(number, created, user, file_date, tag="a"):
    return (number, created, user, 0, tag, "brand", "x", "mobile", None, file_date)


SESSION_ROWS = [
    session(1.0, at(MAY, 10), 7, MAY),
    session(2.0, at(MAY, 11), 42, MAY),
    session(1.0, at(MAY, 10), 7, JUNE, tag="b"),
    session(3.0, at(JUNE, 9), None, JUNE),
    session(4.0, None, 9, JULY),
    session(None, at(JULY, 7), 9, JULY),
    session(5.0, at(JULY, 8), 42, JULY),
    session(5.0, at(JULY, 8), 42, JULY),
    session(6.0, at(JUNE, 23), 8, JULY),
]
ORDER_ROWS = [
    (1, at(JULY, 9), 5.0, 42, 1, Decimal("5.00"), JULY),
    (2, at(JUNE, 9), 3.0, None, 1, Decimal("6.00"), JULY),
    (None, at(JULY, 9), 5.0, 42, 1, Decimal("7.00"), JULY),
]
PRODUCT_ROWS = [
    (1, MAY, "mid", Decimal("1.00"), MAY),
    (4, MAY, "early", Decimal("2.00"), MAY),
    (1, JUNE, "new", Decimal("3.00"), JULY),
    (1, JUNE, "newer", None, JULY),
    (3, JUNE, "added", Decimal("4.00"), JULY),
    (None, JUNE, "no key", None, JULY),
]
RAW_LINES = {
    SESSIONS: ["1,2024-07-02 10:00:00,7,0,a,brand,x,mobile,", "2,2024-07-02 10:00:00,7"],
    ORDERS: ['1,2024-07-02 10:00:00,1,7,1,"12,50"', "2,2024-07-02 10:00:00,1,7,1,12.50"],
    PRODUCTS: ['1,2024-07-01,"a ""b"", c"'],
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    lines = [
        (f"raw/{feed.folder}/{JULY}/f.csv", i + 1, line)
        for feed, rest in RAW_LINES.items() for i, line in enumerate([",".join(feed.columns), *rest])
    ]
    tables = {
        "session_feed": (SESSION_ROWS, "website_session_id double, created_at timestamp_ntz, user_id int, is_repeat_session int,"
                         " utm_source string, utm_campaign string, utm_content string, device_type string, http_referer string, file_date date"),
        "order_feed": (ORDER_ROWS, "order_id bigint, created_at timestamp_ntz, website_session_id double, user_id int, product_Id int,"
                       " amount decimal(12,2), file_date date"),
        "product_feed": (PRODUCT_ROWS, "product_Id int, created_at date, product_name string, list_price decimal(10,2), file_date date"),
        "product_dim": ([(1, MAY, "old", at(MAY, 0)), (2, MAY, "kept", at(MAY, 0))],
                        "product_Id int, created_at date, product_name string, ingestion_date timestamp_ntz"),
        "raw_lines": (lines, "file_path string, line_no int, line string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_a_day_holds_its_own_sessions_and_orders(spark, root):
    got = jobs.load_sessions_day(spark, root)
    assert rows(got, "website_session_id", "year_month", "file_date") == [(5.0, 202407, JULY)] * 2
    assert got.where("ingestion_date is null").isEmpty()
    assert rows(jobs.load_orders_day(spark, root), "order_id", "amount", "year_month") == [(1, Decimal("5.00"), 202407)]


def test_a_file_keeps_late_and_undated_sessions(spark, root):
    got = jobs.load_sessions_by_file_date(spark, root)
    assert rows(got, "website_session_id", "year_month") == [(4.0, None), (5.0, 202407), (5.0, 202407), (6.0, 202406)]


def test_the_latest_file_is_stamped_as_it_is(spark, root):
    got = jobs.stamped_latest_file(spark, root)
    assert rows(got, "website_session_id", "file_date") == [(4.0, JULY), (5.0, JULY), (5.0, JULY), (6.0, JULY), (None, JULY)]


def test_months_are_replaced_and_visitors_purged_on_one_fact(spark, root):
    wh = jobs._backfilled(spark, root, SESSIONS)
    kept = ["website_session_id", "utm_source", "year_month"]
    got = jobs.overwrite_session_months(spark, root, wh=wh)
    assert rows(got, *kept) == [
        (1.0, "b", 202405), (2.0, "a", 202405), (3.0, "a", 202406), (5.0, "a", 202407), (5.0, "a", 202407), (6.0, "a", 202406)]
    for _ in range(2):
        got = jobs.purge_user_sessions(spark, root, wh=wh)
        assert rows(got, *kept) == [(1.0, "b", 202405), (3.0, "a", 202406), (6.0, "a", 202406)]


def test_products_take_the_newest_files_values(spark, root):
    later = [(1, "newer", None), (2, "kept", None), (3, "added", Decimal("4.00"))]
    columns = ["product_Id", "product_name", "list_price"]
    assert rows(jobs.merge_products_new_columns(spark, root), *columns) == later
    everything = [*later, (4, "early", Decimal("2.00"))]
    assert rows(jobs.current_products(spark, root), *columns) == everything
    assert rows(jobs.create_products_on_first_write(spark, root), *columns) == everything


def test_each_missing_file_is_logged_once(spark, root):
    got = jobs.log_load_failures(spark, root, start=str(MAY), end=str(JUNE)).collect()
    missing = [("orders", MAY), ("orders", JUNE), ("products", JUNE)]
    assert len(got) == len(missing)
    for source, day in missing:
        assert sum(r.source == source and str(day) in r.remarks for r in got) == 1
    assert {r.functionName for r in got} == {"read_file"}


def test_raw_lines_become_typed_or_quarantined_rows(spark, root):
    assert rows(jobs.parse_order_lines(spark, root), "order_id", "amount") == [(1, None), (2, Decimal("12.50"))]
    assert rows(jobs.parse_product_lines(spark, root), "product_Id", "product_name") == [(1, 'a "b", c')]
    assert rows(jobs.quarantine_session_rows(spark, root), "line_no", "status", "reason") == [
        (2, "clean", None), (3, "quarantined", "field_count")]


def test_no_task_gets_all_sessions_of_a_crawler(spark):
    visits = spark.range(0, 4000, 1, 8).select(
        F.col("id").cast("double").alias("website_session_id"),
        F.expr("case when id % 4 = 0 then 1 when id % 4 = 1 then null else id div 2 end").cast("int").alias("user_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = models.with_user_sessions(visits).withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(got) == 4000
    sizes = got["user_id"].map(got["user_id"].value_counts()).fillna(0)
    assert (got["user_sessions"] == sizes).all()
    for rest in (got[got["user_id"] == 1], got[got["user_id"].isna()]):
        assert rest["task"].value_counts().max() < len(rest) / 4


def test_metrics_from_maintained_sessions_equal_those_from_the_feed(spark, root):
    for folder in (root, data_dir("sf0.001")):
        landed = jobs.Tables(spark, folder)
        wh = warehouse.new_warehouse(spark)
        warehouse.create_database(spark, wh)
        name = wh.table("sessions_latest")
        for part in (1, 0, 2):  # a later file before earlier ones
            loaders.update_latest_sessions(spark, name, landed.sessions.where(F.dayofyear("file_date") % 3 == part))
        columns = [*SESSIONS.columns, "file_date"]
        assert rows(latest_sessions(spark.table(name)), *columns) == rows(latest_sessions(landed.sessions), *columns)
        maintained = metrics.daily_campaign_sales(spark.table(name), landed.orders)
        expected = metrics.daily_campaign_sales(landed.sessions, landed.orders)
        assert rows(maintained, *expected.columns) == rows(expected, *expected.columns)
