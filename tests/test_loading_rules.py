"""How landing files are read: quoting, amounts, headers, prices and late files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from daymark.feeds import ORDERS, PRODUCTS, SESSIONS
from daymark.operators.merge import merge_upsert
from daymark.plans import erasure, loaders, models, warehouse
from daymark.sources import files, raw_lines
from daymark.sources.landing import FolderLanding
from daymark.streaming import aggregates, ingest

DAY = dt.date(2024, 7, 1)


def put(root, feed, day, name, lines):
    folder = os.path.join(root, feed.folder, str(day))
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(feed.columns) if lines[0] is None else lines[0], *lines[1:]]) + "\n")


def session(number, day=DAY, tag="search"):
    return f"{number},{day} 10:00:00,{number},0,{tag},brand,x,mobile,"


def as_raw(spark, feed, lines):
    rows = [(f"raw/{feed.folder}/{DAY}/f.csv", i + 1, line) for i, line in enumerate(["header", *lines])]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_folders_and_raw_lines_read_alike(spark, tmp_path):
    orders = ['1,2024-07-01 10:00:00,1,1,1,"12,50"', "2,2024-07-01 10:00:00.5,1,1,1,12.50", "3,,1,x,1,1e3", "4,2024-07-01 10:00:00,1,1,1,abc"]
    products = ['1,2024-07-01,"a ""b"", c"', "2,2024-07-01,plain"]
    for feed, lines in ((ORDERS, orders), (PRODUCTS, products)):
        put(tmp_path, feed, DAY, "f.csv", [None, *lines])
        key = feed.columns[0]
        read = FolderLanding(spark, feed, str(tmp_path)).day(DAY).select(*feed.columns).orderBy(key).collect()
        assert read == raw_lines.parse_lines(as_raw(spark, feed, lines), feed).select(*feed.columns).orderBy(key).collect()
        if feed is ORDERS:
            assert [None if r.amount is None else float(r.amount) for r in read] == [None, 12.5, 1000.0, None]
        else:
            assert [r.product_name for r in read] == ['a "b", c', "plain"]


def test_prices_are_read_where_a_file_has_them(spark, tmp_path):
    landing = FolderLanding(spark, PRODUCTS, str(tmp_path), check_header=True)
    put(tmp_path, PRODUCTS, DAY, "f.csv", ["product_Id,created_at,product_name,list_price", "1,2024-07-01,a,12.00"])
    put(tmp_path, PRODUCTS, dt.date(2024, 7, 2), "f.csv", [None, "1,2024-07-01,b"])
    assert float(landing.day(DAY).first().list_price) == 12
    assert "list_price" not in landing.day(dt.date(2024, 7, 2)).columns


@pytest.mark.parametrize("header", ["Product_id,created_at,product_name", "created_at,product_Id,product_name"])
def test_a_wrong_header_fails_the_load(spark, tmp_path, header):
    put(tmp_path, PRODUCTS, DAY, "f.csv", [header, "1,2024-07-01,b"])
    with pytest.raises(raw_lines.HeaderMismatch):
        FolderLanding(spark, PRODUCTS, str(tmp_path), check_header=True).day(DAY)


def test_upsert_keeps_columns_that_the_source_lacks(spark):
    target = spark.createDataFrame([(1, "old", 9.5), (2, "kept", 3.0)], "id int, name string, price double")
    source = spark.createDataFrame([(1, "new"), (3, "added")], "id int, name string")
    got = sorted(tuple(r) for r in merge_upsert(target, source, ["id"]).collect())
    assert got == [(1, "new", 9.5), (2, "kept", 3.0), (3, "added", None)]


@pytest.mark.parametrize("partitioned", [False, True])
def test_product_files_without_prices_leave_them(spark, tmp_path, partitioned):
    wh = warehouse.new_warehouse(spark)
    warehouse.create_database(spark, wh)
    name = wh.table("products")
    stored = spark.createDataFrame(
        [(1, DAY, "old", 9.5)], "product_Id int, created_at date, product_name string, list_price double",
    ).withColumns({"list_price": F.col("list_price").cast("decimal(10,2)"), "ingestion_date": F.lit(None).cast("timestamp_ntz")})
    warehouse.create_table(spark, name, stored.schema, "created_at" if partitioned else None)
    warehouse.append(spark, stored, name)
    put(tmp_path, PRODUCTS, DAY, "f.csv", [None, f"1,{DAY},new"])
    loaders.load_products_day(spark, wh, FolderLanding(spark, PRODUCTS, str(tmp_path)), DAY)
    row = spark.table(name).first()
    assert (row.product_name, float(row.list_price)) == ("new", 9.5)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
@pytest.mark.parametrize("partitioned", [False, True])
def test_all_ways_of_loading_leave_the_same_prices(spark, tmp_path, partitioned, file_format):
    """Files with a price, with an empty one and without the column, for products that are stored and new."""
    days = [dt.date(2024, 7, d) for d in (1, 2, 3)]
    header = "product_Id,created_at,product_name,list_price"
    put(tmp_path / "csv", PRODUCTS, days[0], "f.csv", [None, f"1,{DAY},b", f"2,{DAY},b", f"3,{DAY},b"])
    put(tmp_path / "csv", PRODUCTS, days[1], "f.csv", [header, f"2,{DAY},c,", f"4,{DAY},c,4.00", f"5,{DAY},c,5.00", ",,c,1.00"])
    put(tmp_path / "csv", PRODUCTS, days[2], "f.csv", [None, f"4,{DAY},d", f"6,{DAY},d"])
    root = str(tmp_path / file_format)
    if file_format == "parquet":
        for day in days:
            rows = FolderLanding(spark, PRODUCTS, str(tmp_path / "csv")).day(day).drop("file_date")
            rows.coalesce(1).write.parquet(f"{root}/{PRODUCTS.folder}/{day}")
    landing = FolderLanding(spark, PRODUCTS, root, file_format=file_format)

    def prices(load):
        wh = warehouse.new_warehouse(spark)
        warehouse.prepare_warehouse(spark, wh, "created_at" if partitioned else None)
        stored = spark.createDataFrame([(1, DAY, "a", 1), (2, DAY, "a", 2), (9, DAY, "a", 9)], "product_Id int, created_at date, product_name string, list_price int")
        loaders.seed_dimension(spark, wh, stored.withColumn("list_price", F.col("list_price").cast("decimal(10,2)")))
        load(wh)
        rows = spark.table(wh.table("products")).collect()
        assert len(rows) == 7
        return {r.product_Id: (r.product_name, None if r.list_price is None else float(r.list_price)) for r in rows}

    want = {1: ("b", 1), 2: ("c", None), 3: ("b", None), 4: ("d", 4), 5: ("c", 5), 6: ("d", None), 9: ("a", 9)}
    assert prices(lambda wh: [loaders.load_products_day(spark, wh, landing, day) for day in days]) == want
    assert prices(lambda wh: loaders.backfill_products(spark, wh, landing)) == want
    assert prices(lambda wh: ingest.ingest_new_product_files(
        spark, wh, root, str(tmp_path / "progress"), file_format=file_format)) == want


def test_quarantine_of_very_long_quoted_fields(spark):
    long = '"' + 'a, ""b"" ' * 12_000 + '"'
    lines = [session(1) + long, session(2) + long + ",one more", session(3) + "plain", '4,"2024-07-01 10:00:00",4,0,5" screen,b,c,d,']
    got = {r.line_no: (r.status, r.reason) for r in raw_lines.quarantine_sessions(as_raw(spark, SESSIONS, lines)).collect()}
    assert got == {2: ("clean", None), 3: ("quarantined", "field_count"), 4: ("clean", None), 5: ("clean", None)}


def test_views_count_files_with_only_a_header(spark, tmp_path):
    put(tmp_path, SESSIONS, DAY, "a.csv", [None, session(1)])
    put(tmp_path, SESSIONS, DAY, "b.csv", [None])
    frames = files.register_views(spark, {"landed_sessions": os.path.join(tmp_path, SESSIONS.folder, str(DAY))})
    row = files.view_file_counts(frames).first()
    assert (row.files, row.data_rows) == (2, 1)


@pytest.mark.parametrize("per_batch", [None, 1])
def test_a_day_in_several_files_keeps_all_rows(spark, tmp_path, per_batch):
    wh = warehouse.prepare_warehouse(spark, warehouse.new_warehouse(spark))
    root, progress = str(tmp_path / "landing"), str(tmp_path / "progress")

    def run():
        ingest.ingest_new_fact_files(spark, wh, SESSIONS, root, progress, file_format="csv", max_files_per_trigger=per_batch)
        return sorted(int(r[0]) for r in spark.table(wh.table(SESSIONS.table)).select("website_session_id").collect())

    put(root, SESSIONS, DAY, "a.csv", [None, *map(session, range(1, 5))])
    put(root, SESSIONS, DAY, "b.csv", [None, *map(session, range(5, 10))])
    assert run() == list(range(1, 10))
    put(root, SESSIONS, DAY, "late.csv", [None, *map(session, range(10, 13))])
    assert run() == list(range(1, 13))


def test_sessions_in_late_files_are_emitted_once(spark, tmp_path):
    wh = warehouse.prepare_warehouse(spark, warehouse.new_warehouse(spark))
    root, progress = str(tmp_path / "landing"), str(tmp_path / "progress")
    put(root, SESSIONS, dt.date(2024, 7, 3), "a.csv", [None, session(1, tag="first"), session(2)])
    aggregates.stream_session_dedupe(spark, wh, root, progress, file_format="csv")
    put(root, SESSIONS, dt.date(2024, 7, 1), "a.csv", [None, session(1, tag="again"), session(3), session(3)])
    aggregates.stream_session_dedupe(spark, wh, root, progress, file_format="csv")
    got = aggregates.first_seen_sessions(spark, wh).collect()
    assert sorted((int(r.website_session_id), r.utm_source) for r in got) == [(1, "first"), (2, "search"), (3, "search")]


def test_late_orders_and_late_sessions_match_once(spark, tmp_path):
    wh = warehouse.prepare_warehouse(spark, warehouse.new_warehouse(spark))
    root, progress = str(tmp_path / "landing"), str(tmp_path / "progress")

    def order(number, of, time):
        return f"{number},{time},{of},1,1,5.00"

    deliveries = [
        ([session(1), session(2)], [order(1, 1, f"{DAY} 12:00:00"), order(3, 3, f"{DAY} 10:30:00")]),
        ([session(3), session(1)], [order(2, 2, f"{DAY} 12:00:01"), order(1, 1, f"{DAY} 12:00:00")]),
        (["4,2024-07-01 23:30:00,4,0,search,brand,x,mobile,"], [order(4, 4, "2024-07-02 01:00:00"), order(5, "", f"{DAY} 10:00:00")]),
    ]
    found = []
    for night, (sessions, orders) in enumerate(deliveries):
        put(root, SESSIONS, DAY + dt.timedelta(days=night), "f.csv", [None, *sessions])
        put(root, ORDERS, DAY + dt.timedelta(days=night), "f.csv", [None, *orders])
        aggregates.stream_order_session_join(spark, wh, root, progress, file_format="csv")
        found.append(sorted(r.order_id for r in aggregates.order_session_matches(spark, wh).collect()))
    assert found == [[1], [1, 3], [1, 3, 4]]


def test_campaign_counts_rewrite_only_the_days_of_new_rows(spark, tmp_path):
    wh = warehouse.prepare_warehouse(spark, warehouse.new_warehouse(spark))
    root, progress = str(tmp_path / "landing"), str(tmp_path / "progress")
    second = DAY + dt.timedelta(days=1)

    def files():
        rows = aggregates.campaign_traffic_result(spark, wh).select("day", F.input_file_name().alias("file")).distinct()
        return {r.day: r.file for r in rows.collect()}

    put(root, SESSIONS, DAY, "f.csv", [None, session(1), session(1), session(2, tag="")])
    put(root, SESSIONS, second, "f.csv", [None, session(3, second)])
    aggregates.stream_campaign_traffic(spark, wh, root, progress, file_format="csv")
    before = files()
    put(root, SESSIONS, second, "late.csv", [None, session(3, second), session(4, second)])
    aggregates.stream_campaign_traffic(spark, wh, root, progress, file_format="csv")
    after = files()
    assert after[DAY] == before[DAY] and after[second] != before[second]
    got = {(r.day, r.utm_source): (r.rows, r.sessions) for r in aggregates.campaign_traffic_result(spark, wh).collect()}
    assert got == {(DAY, "search"): (2, 1), (DAY, None): (1, 1), (second, "search"): (3, 2)}


def test_forecast_of_a_steady_new_campaign_is_steady(spark):
    start = dt.datetime(2024, 3, 1, 12)
    rows = [(float(day * 10 + i), start + dt.timedelta(days=day), 1, DAY) for day in range(35) for i in range(10)]
    feed = spark.createDataFrame(rows, "website_session_id double, created_at timestamp_ntz, user_id int, file_date date")
    for column in ("utm_source", "utm_campaign", "utm_content", "device_type", "http_referer"):
        feed = feed.withColumn(column, F.lit("a"))
    got = models.forecast_campaign_sessions(feed.withColumn("is_repeat_session", F.lit(0))).collect()
    assert len(got) == 28
    assert all(r.forecast_sessions == pytest.approx(10) for r in got)


def test_erased_visitors_do_not_come_back(spark):
    # Made up: visitor 1 was last seen in June; a row without a visitor shares a session with them, another doesn't.
    days = [dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    visits = [(1, 1, days[0]), (1, 1, days[0]), (1, None, days[1]), (2, 2, days[0]), (3, 2, days[1]), (4, None, days[0])]
    sessions = spark.createDataFrame(
        [(float(i), dt.datetime.combine(day, dt.time(9)), user, day) for i, user, day in visits],
        "website_session_id double, created_at timestamp_ntz, user_id int, file_date date")
    orders = sessions.select(F.lit(7).cast("bigint").alias("order_id"), "*").where("user_id = 1")
    wh = warehouse.prepare_warehouse(spark, warehouse.new_warehouse(spark))
    landing = {}
    for feed, rows in ((SESSIONS, sessions), (ORDERS, orders)):
        for field in feed.schema.fields:
            if field.name not in rows.columns:
                rows = rows.withColumn(field.name, F.lit(None).cast(field.dataType))
        landing[feed.label] = wh.table(f"landed_{feed.label}")
        warehouse.write_or_create(spark, rows.select(*feed.columns, "file_date"), landing[feed.label], partition_by="file_date")
        loaders.replace_fact_days(spark, wh.table(feed.table), loaders.fact_rows(feed, spark.table(landing[feed.label])), days)
    for erased in (True, False):
        rows = erasure.erase_inactive_visitors(spark, wh, landing, "2024-07-01").collect()
        assert [sum(r.rows_erased for r in rows if (r.store, r.feed) == ("landing", feed)) for feed in ("website_sessions", "orders")] == (
            [3, 2] if erased else [0, 0])
        for name in (landing["sessions"], wh.table("sessions_staging")):
            left = sorted((r.website_session_id, r.user_id or 0) for r in spark.table(name).collect())
            assert left == [(2, 2), (3, 2), (4, 0)]
        assert spark.table(landing["orders"]).isEmpty() and spark.table(wh.table("orders_staging")).isEmpty()
