"""Queries whose result is checked against stated error bounds, brute force or round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

import pandas as pd
from pyspark.sql import functions as F

from daymark.feeds import PRODUCTS, SESSIONS
from daymark.plans import jobs
from daymark.sources.raw_lines import check_headers, parse_lines, quarantine_sessions
from tests.conftest import data_dir

SF = "sf0.01"


def test_approx_daily_users_within_bounds(spark):
    root = data_dir(SF)
    approx = jobs.approx_daily_users(spark, root).toPandas()
    exact = (
        jobs.daily_campaign_traffic(spark, root)
        .groupBy("day", "utm_source")
        .agg(F.sum("sessions").alias("s"))
        .toPandas()
    )
    users = (
        spark.read.parquet(f"{root}/session_feed.parquet")
        .transform(lambda df: jobs.M.metric_sessions(df))
        .groupBy("day", "utm_source")
        .agg(F.count_distinct("user_id").alias("users"))
        .toPandas()
    )
    m = approx.merge(users, on=["day", "utm_source"], how="outer").merge(exact, on=["day", "utm_source"])
    assert (m["sessions"] == m["s"]).all()
    err = (m["approx_users"] - m["users"]).abs()
    small = m["users"] < 40
    tight = ((~small) & (err <= 0.05 * m["users"])) | (small & (err <= 2))
    loose = ((~small) & (err <= 0.15 * m["users"])) | (small & (err <= 6))
    assert tight.mean() >= 0.95 and loose.all()


def test_approx_quantiles_within_rank_error(spark):
    root = data_dir(SF)
    approx = jobs.approx_order_amount_quantiles(spark, root).toPandas()
    orders = (
        jobs.M.credited_orders(
            spark.read.parquet(f"{root}/session_feed.parquet"), spark.read.parquet(f"{root}/order_feed.parquet")
        )
        .where(F.col("amount").isNotNull())
        .select("utm_source", F.col("amount").cast("double").alias("amount"))
        .toPandas()
    )
    for _, row in approx.iterrows():
        group = orders[orders["utm_source"].isna()] if row["utm_source"] is None else orders[orders["utm_source"] == row["utm_source"]]
        values = sorted(group["amount"])
        n = len(values)
        assert n == row["orders"]
        for p, q in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            slack = max(1, 0.01 * n)
            lo = values[max(0, math.floor(p * n - slack) - 1)]
            hi = values[min(n - 1, math.ceil(p * n + slack))]
            assert lo <= q <= hi and q in values


def test_top_referer_hosts_are_the_heaviest(spark):
    root = data_dir(SF)
    top = {r.referer_host: r.approx_sessions for r in jobs.approx_top_referer_hosts(spark, root).collect()}
    exact = {r.referer_host: r.sessions for r in jobs.daily_referer_traffic(spark, root).groupBy("referer_host").agg(F.sum("sessions").alias("sessions")).collect() if r.referer_host}
    ranked = sorted(exact.values(), reverse=True)
    assert len(top) == min(20, len(exact))
    for host, count in top.items():
        assert count == exact[host]
    if len(ranked) > 20:
        assert min(top.values()) >= ranked[19]


def test_conversion_model_quality(spark):
    root = data_dir(SF)
    scores = jobs.predict_session_conversion(spark, root).toPandas()
    truth = jobs.session_outcomes(spark, root).where(
        F.col("created_at") >= F.lit("2024-09-01").cast("timestamp_ntz")
    ).select("website_session_id", "converted").toPandas()
    m = scores.merge(truth, on="website_session_id")
    assert len(m) == len(truth) == len(scores)
    assert m["probability"].between(0, 1).all()
    ranks = m["probability"].rank()
    pos = m["converted"].astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.58
    share = pos.mean()
    assert abs(m["probability"].mean() - share) <= 0.25 * share


def test_forecast_covers_four_weeks_per_campaign(spark):
    root = data_dir(SF)
    fc = jobs.forecast_campaign_sessions(spark, root).toPandas()
    groups = fc.groupby(["utm_source", "utm_campaign"], dropna=False)
    assert (groups.size() == 28).all()
    assert (fc["forecast_sessions"] >= 0).all()


def _brute_force_parse(lines: list[str], width: int) -> list[list[str | None]]:
    out = []
    for text in lines:
        text = text.lstrip("﻿").rstrip("\r")
        if not text.strip():
            continue
        fields = next(csv.reader(io.StringIO(text)))
        fields = (fields + [None] * width)[:width]
        out.append([f if f != "" else None for f in fields])
    return out


def test_raw_session_lines_parse_like_a_csv_reader(spark):
    # Made-up landing lines for the test, with the quirks real files carry.
    lines = [
        "website_session_id,created_at,user_id,is_repeat_session,utm_source,utm_campaign,utm_content,device_type,http_referer",
        "1,2024-11-01 01:00:00.5,7,0,searchco,nonbrand,cr_1,desktop,https://www.searchco.example\r",
        '2,2024-11-01 02:00:00,8,1,"a,b","say ""hi""",NULL,mobile,',
        "",
        "3,not-a-time,u9,0,,,,,",
        "4,2024-11-01 03:00:00,9",
        "5,2024-11-01 04:00:00,9,0,s,c,x,d,r,extra,fields",
        "   ",
    ]
    raw = spark.createDataFrame(
        [("raw/website_sessions/2024-11-01/s.csv", i + 1, t) for i, t in enumerate(lines)],
        "file_path string, line_no int, line string",
    )
    got = parse_lines(raw, SESSIONS).orderBy("line_no").collect()
    expected = _brute_force_parse(lines[1:], 9)
    assert len(got) == len(expected) == 5
    for row, exp in zip(got, expected):
        assert row.file_date == dt.date(2024, 11, 1)
        assert [row.utm_source, row.utm_campaign, row.utm_content, row.device_type, row.http_referer] == exp[4:]
    assert got[0].created_at == dt.datetime(2024, 11, 1, 1, 0, 0, 500000)
    assert got[2].created_at is None and got[2].user_id is None
    assert got[1].utm_content == "NULL"
    status = {r.line_no: r.reason for r in quarantine_sessions(raw).collect()}
    assert status == {2: None, 3: None, 5: "bad_value", 6: "field_count", 7: "field_count"}


def test_product_header_in_another_order_binds_by_position(spark):
    # Made-up product file whose header lists the columns in another order.
    raw = spark.createDataFrame(
        [
            ("raw/products/2024-11-05/p.csv", 1, "﻿product_name,product_Id,created_at"),
            ("raw/products/2024-11-05/p.csv", 2, "Lamp,12,2024-11-01"),
            ("raw/products/2024-11-06/p.csv", 1, "product_Id,created_at,product_name\r"),
            ("raw/products/2024-11-06/p.csv", 2, "13,2024-11-02 10:00:00,Desk\r"),
        ],
        "file_path string, line_no int, line string",
    )
    rows = {r.file_path[13:23]: r for r in parse_lines(raw, PRODUCTS).collect()}
    assert rows["2024-11-05"].product_Id is None and rows["2024-11-05"].product_name == "2024-11-01"
    assert rows["2024-11-06"].created_at == dt.date(2024, 11, 2) and rows["2024-11-06"].product_name == "Desk"
    headers = {r.file_date.isoformat(): r for r in check_headers(raw).collect()}
    assert not headers["2024-11-05"].header_ok and headers["2024-11-05"].missing == []
    assert headers["2024-11-06"].header_ok and headers["2024-11-06"].data_lines == 1


def test_parse_covers_every_data_line(spark):
    root = data_dir(SF)
    raw = spark.read.parquet(f"{root}/raw_lines.parquet")
    for feed, prefix in ((SESSIONS, "raw/website_sessions/"), (PRODUCTS, "raw/products/")):
        n = raw.where(F.col("file_path").startswith(prefix) & (F.col("line_no") > 1)).toPandas()
        blank = n["line"].str.replace("\r", "", regex=False).str.strip() == ""
        assert parse_lines(raw, feed).count() == int((~blank).sum())
    assert isinstance(pd.__version__, str)


def test_forecast_beats_a_flat_average_on_held_out_weeks(spark):
    from daymark.plans.models import forecast_campaign_sessions

    root = data_dir(SF)
    feed = spark.read.parquet(f"{root}/session_feed.parquet")
    daily = jobs.daily_campaign_traffic(spark, root).toPandas()
    last = daily["day"].max()
    cut = last - dt.timedelta(days=28)
    fc = forecast_campaign_sessions(feed, until=cut).toPandas()
    actual = daily[daily["day"] > cut].groupby(["utm_source", "utm_campaign"], dropna=False)["sessions"].sum()
    history = daily[daily["day"] <= cut]
    flat = history.groupby(["utm_source", "utm_campaign"], dropna=False)["sessions"].mean() * 28
    predicted = fc.groupby(["utm_source", "utm_campaign"], dropna=False)["forecast_sessions"].sum()
    frame = pd.DataFrame({"actual": actual, "predicted": predicted, "flat": flat}).dropna()
    frame = frame[frame["actual"] >= 100]
    err = (frame["predicted"] - frame["actual"]).abs().sum() / frame["actual"].sum()
    flat_err = (frame["flat"] - frame["actual"]).abs().sum() / frame["actual"].sum()
    assert err < 0.25 and err < flat_err
