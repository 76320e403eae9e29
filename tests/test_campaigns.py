"""Attribution, baskets, anomalies and headline figures against plain Python on small invented feeds."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from daymark.feeds import SESSIONS
from daymark.plans import anomalies, attribution, catalogue, jobs, kpis, recommend
from daymark.plans import metrics as M
from daymark.plans import warehouse as W
from tests.conftest import data_dir

DAY = dt.date(2024, 3, 1)
START = dt.datetime(2024, 3, 1, 9)
COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SESSIONS.schema.fields) + ", file_date date"


def session_feed(spark, rows):
    """Rows of id, time, visitor, source, campaign and file date."""
    full = [(float(i) if i is not None else None, t, u, 0, s, c, None, None, None, f) for i, t, u, s, c, f in rows]
    return spark.createDataFrame(full, COLUMNS)


def order_feed(spark, rows):
    """Rows of id, time, session, visitor, product, amount and file date."""
    frame = spark.createDataFrame(
        [(i, t, float(s) if s is not None else None, u, p, a, f) for i, t, s, u, p, a, f in rows],
        "order_id bigint, created_at timestamp_ntz, website_session_id double, user_id int, product_Id int, amount int, file_date date")
    return frame.withColumn("amount", F.col("amount").cast("decimal(12,2)"))


def chance_to_convert(steps, removed=None):
    """By repeated substitution: the chance to reach an order from the start."""
    chance = defaultdict(float)
    for _ in range(3000):
        for state, nexts in steps.items():
            total = sum(nexts.values())
            chance[state] = sum(n / total * (1.0 if to == "order" else 0.0 if to in ("nothing", removed) else chance[to]) for to, n in nexts.items())
    return chance["start"]


def journeys(visitors=60, seed=1):
    """Sessions of many visitors, one of them with most sessions, some at the same time, some without tags."""
    rng = random.Random(seed)
    sessions, orders = [], []
    for i in range(900):
        user = 42 if i % 2 else rng.randrange(visitors)
        time = START + dt.timedelta(hours=rng.randrange(24 * 12))
        tags = rng.choice([("search", "brand"), ("search", None), (None, None), ("social", "x"), ("mail", "x")])
        sessions.append((i, time, user, *tags, DAY))
        if rng.random() < (0.3 if tags[0] == "mail" else 0.05):
            orders.append((i, time + dt.timedelta(minutes=9), i, user, rng.randrange(5), rng.randrange(1, 90), DAY))
    return sessions, orders


def test_credit_by_removal_equals_plain_python(spark):
    sessions, orders = journeys()
    odd = [(1000, None, 7, "search", "brand", DAY), (1001, START, None, "search", "brand", DAY), (None, START, 3, "a", "b", DAY)]
    got = attribution.multi_touch_attribution(spark, session_feed(spark, sessions + odd), order_feed(spark, orders)).collect()
    converted = {o[2] for o in orders}
    paths, steps = defaultdict(list), defaultdict(Counter)
    for row in sorted(sessions, key=lambda r: (r[1], r[0])):
        paths[row[2]].append(row)
    for rows in paths.values():
        state = "start"
        for row in rows:
            steps[state][row[3:5]] += 1
            state = row[3:5]
            if row[0] in converted:
                steps[state]["order"] += 1
                state = "start"
        if state != "start":
            steps[state]["nothing"] += 1
    whole = chance_to_convert(steps)
    effects = {c: 1 - chance_to_convert(steps, c) / whole for c in steps if c != "start"}
    revenue = sum(o[5] for o in orders)
    assert {(r.utm_source, r.utm_campaign) for r in got} == set(effects)
    for r in got:
        channel = (r.utm_source, r.utm_campaign)
        assert r.sessions == sum(s[3:5] == channel for s in sessions)
        assert r.conversions == sum(s[3:5] == channel and s[0] in converted for s in sessions)
        assert r.removal_effect == pytest.approx(effects[channel], abs=1e-9)
        assert r.revenue_credit == pytest.approx(revenue * effects[channel] / sum(effects.values()), abs=1e-6)


def test_without_orders_there_is_no_credit(spark):
    sessions, _ = journeys()
    rows = attribution.multi_touch_attribution(spark, session_feed(spark, sessions), order_feed(spark, [])).collect()
    assert len(rows) == 5
    assert all(r.removal_effect is None and r.revenue_credit is None and r.conversions == 0 for r in rows)
    assert attribution.multi_touch_attribution(spark, session_feed(spark, []), order_feed(spark, [])).collect() == []


def test_orders_go_to_the_last_tagged_session(spark):
    sessions, orders = journeys(seed=2)
    orders += [(5000, START - dt.timedelta(days=1), None, 42, 1, 5, DAY), (5001, START + dt.timedelta(days=90), None, 42, 1, None, DAY),
               (5002, sessions[0][1], None, sessions[0][2], 1, 8, DAY), (5003, START, None, None, 1, 3, DAY)]
    want = defaultdict(lambda: [0, set(), 0])
    for _, time, _, user, _, amount, _ in orders:
        if user is not None:
            seen = [s for s in sessions if s[2] == user and s[3] is not None and s[1] <= time]
            row = want[max(seen, key=lambda s: (s[1], s[0]))[3:5] if seen else (None, None)]
            row[0] += 1
            row[1].add(user)
            row[2] += amount or 0
    got = attribution.last_touch_revenue(session_feed(spark, sessions), order_feed(spark, orders)).collect()
    assert {tuple(r)[:2]: (r.orders, r.buyers, int(r.revenue)) for r in got} == {c: (n, len(u), a) for c, (n, u, a) in want.items()}


@pytest.mark.parametrize("basket_part", [200, 3])
def test_pairs_of_products_equal_brute_force(spark, basket_part):
    rng = random.Random(4)
    bought = [(u, rng.randrange(40)) for u in range(30) for _ in range(3)] + [(42, p) for p in range(40)] * 2 + [(None, 1), (None, 2)]
    feed = order_feed(spark, [(i, START, None, u, p, 1, DAY) for i, (u, p) in enumerate(bought)])
    buyers = defaultdict(set)
    for user, product in bought:
        if user is not None:
            buyers[product].add(user)
    everyone = len(set().union(*buyers.values()))
    want = {(a, b): (len(x & y), len(x), len(y)) for a, x in buyers.items() for b, y in buyers.items() if a < b and x & y}
    rows = catalogue.products_bought_together(feed, basket_part).collect()
    assert len(rows) == len(want)
    assert {(r.product_a, r.product_b): tuple(r)[2:5] for r in rows} == want
    assert all(r.lift == pytest.approx(r.buyers_both * everyone / (r.buyers_a * r.buyers_b)) for r in rows)


def test_planted_outages_and_surges_are_found(spark):
    per_day = {}
    for i in range(100):
        day = DAY + dt.timedelta(days=i)
        per_day[day] = 10 if day.weekday() > 4 else 40  # quiet weekends
    outage, surge = DAY + dt.timedelta(days=80), DAY + dt.timedelta(days=90)
    per_day[outage], per_day[surge] = 0, 90
    rows = [(d, n) for d, days in enumerate(sorted(per_day)) for n in range(per_day[days])]
    feed = session_feed(spark, [(i, START + dt.timedelta(days=d, seconds=n), 1, "search", None, DAY) for i, (d, n) in enumerate(rows)])
    found = {r.day: r.verdict for r in anomalies.traffic_anomalies(feed).collect()}
    assert len(found) == 100 - 56
    assert {day: v for day, v in found.items() if v != "normal"} == {outage: "outage", surge: "surge"}


def corrected_feeds(spark):
    rng = random.Random(6)
    sessions, orders = [], []
    for file in range(8):
        landed = DAY + dt.timedelta(days=file)
        for _ in range(40):
            time = None if rng.random() < 0.1 else START + dt.timedelta(days=file - rng.randrange(3))
            sessions.append((rng.randrange(90), time, rng.choice([None, 1, 2, 42, 42]), "a", "b", landed))
            orders.append((rng.randrange(60), START + dt.timedelta(days=file - rng.randrange(3)), 1, 1, 1, rng.choice([None, 5, 9]), landed))
    return session_feed(spark, sessions), order_feed(spark, orders)


def test_figures_known_at_each_landing_date(spark):
    sessions, orders = corrected_feeds(spark)
    rows = kpis.kpi_changes(sessions, orders).collect()
    known = {}
    for file in range(8):
        landed = DAY + dt.timedelta(days=file)
        until = F.col("file_date") <= F.lit(landed)
        summary = {r.day: (r.sessions, r.users, r.orders, r.revenue) for r in M.daily_kpi_summary(sessions.where(until), orders.where(until)).collect()}
        changed = {r.day: r for r in rows if r.file_date == landed}
        zeros = (0, 0, 0, 0)
        assert set(changed) == {d for d in set(summary) | set(known) if summary.get(d, zeros) != known.get(d, zeros)}
        for day, r in changed.items():
            assert tuple(r)[2:6] == summary.get(day, zeros)
            assert tuple(r)[6:] == known.get(day, zeros)
        known = summary
    since = DAY + dt.timedelta(days=5)
    assert sorted(kpis.kpi_changes(sessions, orders, since).collect()) == sorted(r for r in rows if r.file_date >= since)


def test_publishing_leaves_other_days_alone(spark):
    days = [DAY + dt.timedelta(days=d) for d in range(4)]
    times = [START + dt.timedelta(days=d) for d in range(4)]
    delivered = [(i, times[i], i, "a", "b", days[i]) for i in range(4)]
    moved = [(3, times[2], 3, "a", "b", days[3] + dt.timedelta(days=1))]  # takes day 3 its only session
    sessions, orders = session_feed(spark, delivered + moved), order_feed(spark, [])
    wh = W.new_warehouse(spark, "test")
    W.create_database(spark, wh)
    name = wh.table("daily_kpis")
    kpis.publish_changed_days(spark, name, kpis.kpi_changes(session_feed(spark, delivered), orders))

    def files():
        paths = [urlparse(f).path for f in spark.table(name).inputFiles()]
        return {f: os.stat(f).st_mtime_ns for f in paths}

    before = files()
    changed = kpis.publish_changed_days(spark, name, kpis.kpi_changes(sessions, orders, since=moved[0][5]))
    assert sorted(changed) == days[2:]
    kept = {f: t for f, t in before.items() if f"day={days[0]}" in f or f"day={days[1]}" in f}
    assert len(kept) == 2 and kept.items() <= files().items()
    summary = M.daily_kpi_summary(sessions, orders).select("day", *kpis.FIGURES).collect()
    assert sorted(spark.table(name).select("day", *kpis.FIGURES).collect()) == sorted(summary)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recommendations_are_new_to_the_buyer_and_worth_giving(spark, folder):
    root, cut = data_dir(folder), dt.datetime(2024, 9, 1)
    before, after = defaultdict(set), defaultdict(set)
    for r in jobs.dedupe_orders_latest(spark, root).select("user_id", "product_Id", "created_at").collect():
        if r.user_id is not None:
            (before if r.created_at < cut else after)[r.user_id].add(r.product_Id)
    given = defaultdict(list)
    for r in jobs.recommend_products(spark, root).orderBy("user_id", "rank").collect():
        given[r.user_id].append((r.rank, r.product_Id))
    sold = Counter(p for products in before.values() for p in products)
    best = sorted(sold, key=lambda p: (-sold[p], p))
    assert set(given) == set(before)
    hits = plain = 0
    for user, rows in given.items():
        products = [p for _, p in rows]
        assert [rank for rank, _ in rows] == list(range(1, 1 + min(10, len(sold) - len(before[user]))))
        assert len(set(products)) == len(products) and not before[user] & set(products) and set(products) <= set(sold)
        hits += len(after[user] & set(products))
        plain += len(after[user] & set([p for p in best if p not in before[user]][:10]))
    print(folder, hits, plain)
    assert plain < 50 or hits >= 0.9 * plain


def test_buyers_of_the_same_single_product_share_their_choice(spark):
    bought = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 7), (4, 8), (5, 7), (5, 8)], "user_id int, product_Id int")
    taste = {r.user_id: r.taste for r in recommend.with_taste(bought).collect()}
    assert taste[1] == taste[2] and len(set(taste.values())) == 4
