"""Nights of raw landing files on standing tables, counted again in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
from collections import defaultdict

import pytest

from daymark.feeds import FEEDS, ORDERS, PRODUCTS, SESSIONS
from daymark.plans import jobs
from daymark.plans import loaders as L
from daymark.plans import warehouse as W
from tests.conftest import data_dir

STAMP = "%Y-%m-%d %H:%M:%S"


def plain_time(text):
    try:
        return dt.datetime.strptime(text, STAMP + (".%f" if "." in text else ""))
    except ValueError:
        return None


def whole(text):
    return text.strip().lstrip("+-").isdigit()


def fits(feed, cells, day):
    """Whether a line of an accepted file is loaded."""
    if feed is PRODUCTS:
        return whole(cells[0])
    time = plain_time(cells[1]) if len(cells) > 1 else None
    if feed is ORDERS:
        return whole(cells[0]) and time is not None and time.date() == day
    number = cells[0].replace(".", "", 1)
    return (len(cells) == 9 and whole(number) and time is not None and time.date() == day
            and all(not c or whole(c) for c in cells[2:4]))


def plain_counts(lines, start):
    files = defaultdict(list)
    for path, number, line in sorted(lines):
        files[path].append(line.removeprefix("﻿").removesuffix("\r"))
    days = sorted({path.split("/")[2] for path in files})
    rows, held = {}, {label: (set(ids) if label == "products" else ids) for label, ids in start.items()}
    for day in days:
        for name, feed in FEEDS.items():
            refused = landed = loaded = 0
            keys = set()
            for path, content in files.items():
                if path.split("/")[1:3] != [name, day]:
                    continue
                if content[0].split(",") != feed.columns:
                    refused += 1
                    continue
                data = [line for line in content[1:] if line.strip()]
                landed += len(data)
                good = [c for c in csv.reader(data) if fits(feed, c, dt.date.fromisoformat(day))]
                loaded += len(good)
                keys |= {int(c[0]) for c in good} if feed is PRODUCTS else set()
            if feed is PRODUCTS:
                held[name] |= keys
                loaded = len(keys)
            else:
                held[name] += loaded
            total = len(held[name]) if feed is PRODUCTS else held[name]
            rows[day, name] = (refused, landed, loaded, total)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_row_of_every_night_is_accounted_for(spark, folder):
    t = jobs.Tables(spark, data_dir(folder))
    start = {
        "website_sessions": jobs.backfill_sessions_range(spark, t.root).count(),
        "orders": jobs.backfill_orders_range(spark, t.root).count(),
        "products": [r.product_Id for r in t.current_products().select("product_Id").collect()],
    }
    want = plain_counts([tuple(r) for r in t.raw_lines.select("file_path", "line_no", "line").collect()], start)
    got = {(str(r.day), r.feed): tuple(r)[2:] for r in jobs.catch_up_nights(spark, t.root).collect()}
    assert got == want
    assert sum(refused for refused, *_ in want.values()) > 0


def test_withdrawn_files_leave_no_trace(spark):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    start, end = dt.date(2024, 8, 5), dt.date(2024, 8, 30)

    def loaded(spans):
        wh = W.prepare_warehouse(spark, W.new_warehouse(spark, "test"))
        L.seed_dimension(spark, wh, t.product_dim)
        for first, last in spans:
            L.backfill_products(spark, wh, t.landing(PRODUCTS), first, last)
            for feed in (SESSIONS, ORDERS):
                L.backfill_fact(spark, wh, feed, t.landing(feed), first, last)
        return wh

    def rows(wh):
        return {f.table: sorted(map(str, spark.table(wh.table(f.table)).drop("ingestion_date").collect())) for f in (SESSIONS, ORDERS, PRODUCTS)}

    first, last = t.landing(SESSIONS).bounds()
    want = rows(loaded([(first, start - dt.timedelta(days=1)), (end + dt.timedelta(days=1), last)]))
    wh = loaded([(first, last)])
    assert rows(wh) != want
    counts = jobs.withdraw_deliveries(spark, t.root, start, end, wh).collect()
    assert rows(wh) == want
    assert {r.table for r in counts} == set(want) and all(start <= r.file_date <= end for r in counts)
    jobs.withdraw_deliveries(spark, t.root, start, end, wh)
    assert rows(wh) == want
