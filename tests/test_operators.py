"""Operators and column expressions against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from daymark.functions.tags import is_untagged, referer_host
from daymark.operators.dedupe import latest_sessions, product_survivors
from daymark.operators.merge import Within, merge_on_condition
from daymark.operators.quantiles import exact_percentiles


def test_exact_percentiles_on_a_heavy_group(spark):
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [("cold", float(rng.random())) for _ in range(7)]
    rows += [(None, 1.0), (None, 3.0), ("one", 5.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p10": 0.1, "p50": 0.5, "p99": 0.99}, slices=13).collect()}
    for key in ("hot", "cold", None, "one"):
        values = np.array([v for g, v in rows if g == key and v is not None])
        row = got[key]
        assert row.n == len(values)
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p99", 0.99)):
            assert abs(getattr(row, name) - np.percentile(values, p * 100)) < 1e-9


def test_referer_host_rules(spark):
    cases = [
        ("https://www.SearchCo.example/path?q=1", "www.searchco.example"),
        ("http://m.friendnet.example:8080/x", "m.friendnet.example"),
        ("android-app://com.app/#frag", "com.app"),
        ("HTTPS://a.example?x", "a.example"),
        ("ftp://x://y/z", "x"),
        ("no scheme here", None),
        ("   ", None),
        (" null ", None),
        ("NULL", None),
        (None, None),
        ("https://", ""),
    ]
    df = spark.createDataFrame([(a,) for a, _ in cases], "http_referer string")
    got = [r[0] for r in df.select(referer_host()).collect()]
    assert got == [b for _, b in cases]


def test_untagged_sources(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("null",), (" NULL ",), ("searchco",), ("nullable",)], "utm_source string")
    assert [r[0] for r in df.select(is_untagged()).collect()] == [True, True, True, True, True, False, False]


def test_latest_session_version_ordering(spark):
    t = dt.datetime(2024, 3, 1, 10, 0, 0)
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    cols = "website_session_id double, created_at timestamp_ntz, user_id int, is_repeat_session int, " \
        "utm_source string, utm_campaign string, utm_content string, device_type string, http_referer string, file_date date"
    rows = [
        (1.0, t, 1, 0, "b", None, None, "mobile", None, d1),
        (1.0, t, 1, 0, "a", None, None, "mobile", None, d2),
        (1.0, None, 1, 0, None, None, None, "mobile", None, d2),
        (2.0, t, 1, 0, "b", None, None, "desktop", None, d1),
        (2.0, t, 1, 0, None, None, None, "desktop", None, d1),
        (None, t, 1, 0, "z", None, None, "desktop", None, d2),
    ]
    out = {r.website_session_id: r for r in latest_sessions(spark.createDataFrame(rows, cols)).collect()}
    assert sorted(out) == [1.0, 2.0]
    assert (out[1.0].utm_source, out[1.0].file_date) == ("a", d2)
    assert out[2.0].utm_source is None


def test_product_survivor_prefers_newest_file_then_latest_date_then_greatest_name(spark):
    cols = "product_Id int, created_at date, product_name string, file_date date"
    d = dt.date
    rows = [
        (1, d(2024, 1, 1), "Zebra", d(2024, 3, 1)),
        (1, d(2024, 1, 1), "Apple", d(2024, 3, 2)),
        (1, d(2024, 1, 1), None, d(2024, 3, 2)),
        (2, None, "Zed", d(2024, 3, 1)),
        (2, d(2024, 1, 5), "Ant", d(2024, 3, 1)),
        (None, d(2024, 1, 5), "Lost", d(2024, 3, 1)),
    ]
    out = {r.product_Id: r.product_name for r in product_survivors(spark.createDataFrame(rows, cols)).collect()}
    assert out == {1: "Apple", 2: "Ant"}
    per_file = product_survivors(spark.createDataFrame(rows, cols), per_file=True)
    assert per_file.count() == 3
    assert per_file.where(F.col("product_Id") == 1).count() == 2


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc", "csv"])
def test_read_typed_round_trips_every_format(spark, file_format):
    from daymark.feeds import SESSION_SCHEMA
    from daymark.sources.files import read_typed

    t = dt.datetime(2024, 3, 1, 10, 0, 0, 123456)
    rows = [(1.0, t, 7, 0, " searchco", "été_promo", None, "mobile", "NULL"), (2.0, None, None, 1, "a,b", 'x"y', "c", None, None)]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/data"
    writer = df.write.format(file_format)
    if file_format == "json":
        writer = writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if file_format == "csv":
        writer = (
            writer.option("header", True)
            .option("escape", '"')  # landing files double the quotes inside a field
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )
    writer.save(path)
    back = read_typed(spark, path, SESSION_SCHEMA, header=True, file_format=file_format)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_require_headers_names_the_bad_files(spark):
    from daymark.feeds import PRODUCTS
    from daymark.sources.raw_lines import HeaderMismatch, require_headers

    # Made-up landing lines: one good product file and one with a renamed column.
    raw = spark.createDataFrame(
        [
            ("raw/products/2024-11-05/p.csv", 1, "product_Id,created_at,product_name"),
            ("raw/products/2024-11-06/p.csv", 1, "product_Id,created,product_name"),
        ],
        "file_path string, line_no int, line string",
    )
    with pytest.raises(HeaderMismatch, match="2024-11-06"):
        require_headers(raw, PRODUCTS)
    require_headers(raw.where(F.col("file_path").contains("11-05")), PRODUCTS)


@pytest.mark.parametrize("kind", ["int", "date", "timestamp_ntz"])
def test_range_merge_equals_the_nested_loop_and_avoids_it(spark, kind):
    rng = random.Random(8)
    day = f"cast(date_add(date'2024-01-01', {{}}) as {kind})" if kind != "int" else "{}"
    points = [(i, rng.choice([None, *range(-60, 60)]), rng.choice("ab")) for i in range(80)]
    ranges, low = [], -50
    while low < 50:
        high = low + rng.randrange(9)
        ranges.append((low, high, rng.choice(["a", "b"])))
        low = high + rng.randrange(1, 6)
    ranges += [(None, 3, "a"), (7, None, "b"), (5, 1, "a")]
    target = spark.createDataFrame(points, "id int, at int, name string").selectExpr("id", day.format("at") + " at", "name")
    source = spark.createDataFrame(ranges, "low int, high int, name string").selectExpr(day.format("low") + " low", day.format("high") + " high", "name", "'new' extra")
    whole = merge_on_condition(target, source, "tgt.name = src.name AND tgt.at BETWEEN src.low AND src.high")
    width = 10 if kind != "timestamp_ntz" else 10 * 86400
    dealt = merge_on_condition(target, source, "tgt.name = src.name", within=Within("at", "low", "high", width))
    assert sorted(map(str, dealt.collect())) == sorted(map(str, whole.collect()))
    free = merge_on_condition(target, source, "true", within=Within("at", "low", "high", width))
    plan = free._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
