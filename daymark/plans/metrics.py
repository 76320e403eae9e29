"""Marketing metrics over the session and order feeds.

All metrics share one attribution rule: sessions are the latest version of each
session with a known start time, orders are the latest version of each order, and an
order is credited to the session whose id it carries. Orders are first reduced to one
row per session (count and revenue), then joined to the sessions; both sides are
already hash-partitioned by session id after deduplication, so the join adds no
shuffle of the session side. Every metric then aggregates with map-side partial
aggregation, so a heavy visitor or a dominant campaign never lands in one task whole.

Tags are grouped as stored: case, blanks and the text ``NULL`` are distinct values and
NULL is a group of its own. Revenue is summed as DECIMAL and returned as
DECIMAL(22,2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import year_month
from daymark.functions.tags import is_untagged, referer_host
from daymark.operators.dedupe import latest_orders, latest_sessions
from daymark.operators.quantiles import exact_percentiles

MONEY = "decimal(22,2)"


def money(col: Column | str) -> Column:
    """A revenue column as DECIMAL(22,2), NULL as zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def ratio(num: Column | str, den: Column | str) -> Column:
    """A double ratio that is NULL instead of failing when the denominator is zero."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


# ---------------------------------------------------------------- attribution

def metric_sessions(session_feed: DataFrame) -> DataFrame:
    """Latest session versions with a start time, with their ``day``."""
    return (
        latest_sessions(session_feed)
        .where(F.col("created_at").isNotNull())
        .withColumn("day", F.to_date("created_at"))
    )


def order_totals(orders: DataFrame) -> DataFrame:
    """Orders and revenue per session id (orders without a session id are left out)."""
    return (
        orders.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )


def with_outcomes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each session with its credited ``orders``, ``revenue`` and ``converted`` flag."""
    return (
        sessions.join(order_totals(orders), "website_session_id", "left")
        .withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)).cast("long"))
        .withColumn("revenue", money("revenue"))
        .withColumn("converted", F.col("orders") > 0)
    )


def attributed(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Metric sessions with their credited orders and revenue."""
    return with_outcomes(metric_sessions(session_feed), latest_orders(order_feed))


def credited_orders(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """One row per credited order, with its session's tags and start time."""
    sessions = metric_sessions(session_feed).select(
        "website_session_id",
        F.col("created_at").alias("session_created_at"),
        "day",
        "utm_source",
        "utm_campaign",
        "utm_content",
        "device_type",
    )
    return latest_orders(order_feed).join(sessions, "website_session_id", "inner")


def _outcome_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.col("converted").cast("long")).alias("converted_sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    ]


def _finish(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", money("revenue")).withColumn(
        "conversion_rate", ratio("converted_sessions", "sessions")
    )


# ---------------------------------------------------------------- daily metrics

def daily_campaign_traffic(session_feed: DataFrame) -> DataFrame:
    """Sessions, distinct users, repeat and new sessions per day, source and campaign."""
    rep = F.col("is_repeat_session")
    return metric_sessions(session_feed).groupBy("day", "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.when(rep == 1, 1).otherwise(0)).cast("long").alias("repeat_sessions"),
        F.sum(F.when(rep == 0, 1).otherwise(0)).cast("long").alias("new_sessions"),
    )


def campaign_sales(outcomes: DataFrame, by: list[str]) -> DataFrame:
    """Sessions, conversions, orders and revenue per the given columns."""
    out = _finish(outcomes.groupBy(*by).agg(*_outcome_aggs()))
    return out.withColumn("revenue_per_session", ratio("revenue", "sessions"))


def daily_campaign_sales(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions, conversions, orders, revenue and rates per day, source and campaign."""
    return campaign_sales(attributed(session_feed, order_feed), ["day", "utm_source", "utm_campaign"]).select(
        "day", "utm_source", "utm_campaign", "sessions", "converted_sessions", "orders",
        "revenue", "conversion_rate", "revenue_per_session",
    )


def daily_product_sales(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, revenue, sessions and average amount per day and product, with its name."""
    per_day = (
        latest_orders(order_feed)
        .withColumn("day", F.to_date("created_at"))
        .groupBy("day", "product_Id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").alias("revenue"),
            F.count_distinct("website_session_id").alias("sessions"),
            F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        )
    )
    names = products.select("product_Id", "product_name")
    return per_day.join(names, "product_Id", "left").select(
        "day", "product_Id", "product_name", "orders", money("revenue").alias("revenue"), "sessions", "avg_amount"
    )


def daily_kpi_summary(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """One row per day: sessions, users, orders (by their own day), revenue, rates."""
    s = metric_sessions(session_feed).groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")
    )
    o = (
        latest_orders(order_feed)
        .where(F.col("created_at").isNotNull())
        .withColumn("day", F.to_date("created_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").alias("revenue"),
            F.count("amount").alias("priced"),
        )
    )
    j = s.join(o, "day", "full")
    return j.select(
        "day",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money("revenue").alias("revenue"),
        F.when(F.coalesce("sessions", F.lit(0)) > 0, ratio(F.coalesce("orders", F.lit(0)), "sessions")).alias(
            "conversion_rate"
        ),
        F.when(F.col("priced") > 0, ratio(F.col("revenue"), "priced")).alias("avg_order_value"),
    )


def daily_device_conversion(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions, conversions, orders and revenue per day and device type."""
    return _finish(attributed(session_feed, order_feed).groupBy("day", "device_type").agg(*_outcome_aggs())).select(
        "day", "device_type", "sessions", "converted_sessions", "orders", "revenue", "conversion_rate"
    )


def daily_referer_traffic(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions, orders and revenue per day and referring host."""
    return (
        attributed(session_feed, order_feed)
        .withColumn("referer_host", referer_host())
        .groupBy("day", "referer_host")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .select("day", "referer_host", "sessions", "orders", money("revenue").alias("revenue"))
    )


def utm_content_performance(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Whole-period performance of each creative within its source and campaign."""
    out = attributed(session_feed, order_feed).groupBy("utm_source", "utm_campaign", "utm_content").agg(
        *_outcome_aggs(), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    return _finish(out).select(
        "utm_source", "utm_campaign", "utm_content", "sessions", "converted_sessions", "orders",
        "revenue", "conversion_rate", "first_day", "last_day",
    )


def new_vs_repeat_conversion(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions, conversions, orders and revenue per day and repeat flag."""
    return _finish(attributed(session_feed, order_feed).groupBy("day", "is_repeat_session").agg(*_outcome_aggs())).select(
        "day", "is_repeat_session", "sessions", "converted_sessions", "orders", "revenue", "conversion_rate"
    )


def monthly_campaign_summary(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Monthly sessions, visitors, conversions, orders and revenue per source and campaign."""
    out = (
        attributed(session_feed, order_feed)
        .withColumn("year_month", year_month("created_at"))
        .groupBy("year_month", "utm_source", "utm_campaign")
        .agg(*_outcome_aggs(), F.count_distinct("user_id").alias("users"))
    )
    return _finish(out).select(
        "year_month", "utm_source", "utm_campaign", "sessions", "users", "converted_sessions",
        "orders", "revenue", "conversion_rate",
    )


def campaign_traffic_rollup(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Day/source/campaign totals with subtotals per day and source, per day, and overall."""
    rolled = attributed(session_feed, order_feed).rollup("day", "utm_source", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"),
        "day",
        "utm_source",
        "utm_campaign",
        "sessions",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money("revenue").alias("revenue"),
    )


def _daily_tag_totals(session_feed: DataFrame, order_feed: DataFrame, by: list[str]) -> DataFrame:
    return attributed(session_feed, order_feed).groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def cumulative_monthly_revenue(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Daily revenue per source and its running month-to-date total."""
    daily = _daily_tag_totals(session_feed, order_feed, ["day", "utm_source"])
    w = (
        Window.partitionBy("utm_source", year_month("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(
        "day",
        "utm_source",
        money("revenue").alias("revenue"),
        money(F.sum("revenue").over(w)).alias("month_to_date"),
    )


def weekly_campaign_growth(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions and revenue per week (from Monday) with the previous week's values and change."""
    week_start = F.date_sub(F.next_day("day", "Mon"), 7)
    weekly = (
        attributed(session_feed, order_feed)
        .withColumn("week_start", week_start)
        .groupBy("week_start", "utm_source", "utm_campaign")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("utm_source", "utm_campaign").orderBy("week_start")
    prev_is_adjacent = F.lag("week_start").over(w) == F.date_sub("week_start", 7)
    out = weekly.select(
        "week_start",
        "utm_source",
        "utm_campaign",
        "sessions",
        money("revenue").alias("revenue"),
        F.when(prev_is_adjacent, F.lag("sessions").over(w)).otherwise(0).cast("long").alias("prev_sessions"),
        money(F.when(prev_is_adjacent, F.lag("revenue").over(w))).alias("prev_revenue"),
    )
    return out.withColumn(
        "sessions_change",
        F.when(
            F.col("prev_sessions") != 0,
            (F.col("sessions") - F.col("prev_sessions")).cast("double") / F.col("prev_sessions"),
        ),
    )


def rolling_7day_campaign_sessions(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day sessions and orders per day, source and campaign."""
    daily = _daily_tag_totals(session_feed, order_feed, ["day", "utm_source", "utm_campaign"])
    w = (
        Window.partitionBy("utm_source", "utm_campaign")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "day",
        "utm_source",
        "utm_campaign",
        F.sum("sessions").over(w).cast("long").alias("sessions_7d"),
        F.sum("orders").over(w).cast("long").alias("orders_7d"),
    )


def untagged_traffic_share(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Share of each day's sessions and revenue without a usable source tag."""
    untagged = is_untagged("utm_source")
    out = (
        attributed(session_feed, order_feed)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(untagged.cast("long")).alias("untagged_sessions"),
            F.sum("revenue").alias("revenue"),
            F.sum(F.when(untagged, F.col("revenue")).otherwise(F.lit(0))).alias("untagged_revenue"),
        )
    )
    return out.select(
        "day",
        "sessions",
        "untagged_sessions",
        ratio("untagged_sessions", "sessions").alias("untagged_share"),
        money("revenue").alias("revenue"),
        money("untagged_revenue").alias("untagged_revenue"),
    )


def hourly_traffic_profile(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Sessions and conversion by ISO weekday, hour and device."""
    out = (
        attributed(session_feed, order_feed)
        .withColumn("weekday", (F.weekday("created_at") + 1).cast("int"))
        .withColumn("hour", F.hour("created_at").cast("int"))
        .groupBy("weekday", "hour", "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum(F.col("converted").cast("long")).alias("converted_sessions"))
    )
    return out.withColumn("conversion_rate", ratio("converted_sessions", "sessions"))


# ---------------------------------------------------------------- visitor-level metrics

def first_touch_revenue(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Each visitor's orders credited to the tags of the visitor's first session.

    Both sides are reduced to one row per visitor before they meet, so the crawler's
    many sessions are combined map-side instead of being joined row by row.
    """
    sessions = latest_sessions(session_feed).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    first = sessions.groupBy("user_id").agg(
        F.min_by(F.struct("utm_source", "utm_campaign"), F.struct("created_at", "website_session_id")).alias("t")
    )
    buys = (
        latest_orders(order_feed)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"))
    )
    users = first.join(buys, "user_id", "left")
    return users.groupBy(F.col("t.utm_source").alias("utm_source"), F.col("t.utm_campaign").alias("utm_campaign")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count("orders").alias("buyers"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        money(F.sum("revenue")).alias("revenue"),
    )


def user_order_summary(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Per visitor seen in either feed: sessions, orders, revenue, first and last times."""
    s = (
        latest_sessions(session_feed)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.min("created_at").alias("first_session_at"))
    )
    o = (
        latest_orders(order_feed)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount").alias("revenue"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    return s.join(o, "user_id", "full").select(
        "user_id",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
        "first_session_at",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money("revenue").alias("revenue"),
        "first_order_at",
        "last_order_at",
    )


def top_products_per_campaign(session_feed: DataFrame, order_feed: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the most revenue per source and campaign, ties kept."""
    per = (
        credited_orders(session_feed, order_feed)
        .groupBy("utm_source", "utm_campaign", "product_Id")
        .agg(F.count(F.lit(1)).alias("orders"), money(F.sum("amount")).alias("revenue"))
    )
    w = Window.partitionBy("utm_source", "utm_campaign").orderBy(F.col("revenue").desc())
    ranked = per.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)
    names = products.select("product_Id", "product_name")
    return ranked.join(names, "product_Id", "left").select(
        "utm_source", "utm_campaign", "product_Id", "product_name", "orders", "revenue", "rank"
    )


def top_users_by_sessions(session_feed: DataFrame, order_feed: DataFrame, k: int = 10) -> DataFrame:
    """Visitors with the most sessions per month (rank <= k, ties kept)."""
    sessions = (
        latest_sessions(session_feed)
        .where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .withColumn("year_month", year_month("created_at"))
        .withColumn("day", F.to_date("created_at"))
    )
    per_session = sessions.join(order_totals(latest_orders(order_feed)), "website_session_id", "left")
    per_user = per_session.groupBy("year_month", "user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("day").alias("days_active"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
    )
    w = Window.partitionBy("year_month").orderBy(F.col("sessions").desc())
    return (
        per_user.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("year_month", "user_id", "sessions", "days_active", "orders", "rank")
    )


# ---------------------------------------------------------------- order-level metrics

def minutes_between(start: str, end: str) -> Column:
    """Minutes from ``start`` to ``end`` as a double, exact to the microsecond."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})").cast("double") / 60_000_000.0


def session_to_order_minutes(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Median and upper-quartile minutes from session start to order per source and campaign.

    Percentiles are exact (linear interpolation at p*(n-1)) and computed without
    holding a campaign's values in one task.
    """
    m = credited_orders(session_feed, order_feed).withColumn("minutes", minutes_between("session_created_at", "created_at"))
    q = exact_percentiles(m, ["utm_source", "utm_campaign"], "minutes", {"median_minutes": 0.5, "p75_minutes": 0.75})
    return q.select("utm_source", "utm_campaign", F.col("n").alias("orders"), "median_minutes", "p75_minutes")


def order_amount_percentiles(order_feed: DataFrame) -> DataFrame:
    """Exact percentiles (linear interpolation at p*(n-1)) and mean of amounts per month."""
    o = latest_orders(order_feed).where(F.col("amount").isNotNull()).withColumn("year_month", year_month("created_at"))
    q = exact_percentiles(o, ["year_month"], "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("year_month", F.col("n").alias("orders"), F.col("mean").alias("mean_amount"), "p50", "p90", "p99")


def session_outcomes(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """One row per session: its credited orders, revenue and whether it converted."""
    return with_outcomes(latest_sessions(session_feed), latest_orders(order_feed)).select(
        "website_session_id", "created_at", "user_id", "utm_source", "utm_campaign", "device_type",
        "orders", "revenue", "converted",
    )


def enrich_orders(session_feed: DataFrame, order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with its session's tags and the product's current name.

    Orders without a session are spread by their own id, so that no task gets them all.
    """
    sessions = latest_sessions(session_feed).select(
        F.col("website_session_id").alias("session_id"),
        F.col("created_at").alias("session_created_at"),
        "utm_source", "utm_campaign", "utm_content", "device_type", "is_repeat_session",
    )
    names = products.select("product_Id", "product_name")
    spread = F.coalesce("website_session_id", -F.col("order_id").cast("double"))
    return (
        latest_orders(order_feed)
        .join(sessions, (spread == F.col("session_id")) & F.col("website_session_id").isNotNull(), "left")
        .join(names, "product_Id", "left")
        .select(
            "order_id", "created_at", F.to_date("created_at").alias("order_day"), "amount", "product_Id",
            "product_name", "website_session_id", "session_created_at", "utm_source", "utm_campaign",
            "utm_content", "device_type", "is_repeat_session",
        )
    )


def product_first_sale(order_feed: DataFrame, products: DataFrame) -> DataFrame:
    """Per product of the dimension: first order, days to it, lifetime orders and revenue."""
    sales = latest_orders(order_feed).groupBy("product_Id").agg(
        F.min("created_at").alias("first_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
    )
    return products.select("product_Id", "created_at").join(sales, "product_Id", "left").select(
        "product_Id",
        "created_at",
        "first_order_at",
        F.datediff(F.to_date("first_order_at"), F.col("created_at")).cast("int").alias("days_to_first_sale"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        money("revenue").alias("revenue"),
    )


def campaign_cohort_retention(session_feed: DataFrame) -> DataFrame:
    """Share of each first-touch cohort that comes back in later months.

    A visitor's cohort is the month and tags of their first session (earliest start,
    then smallest id). Per cohort and months since that first month: visitors active
    (with a session) and that count over the cohort's size. Visitors are reduced to one
    first-touch row and one row per active month before they meet, so a visitor with
    very many sessions never sits in one task.
    """
    sessions = latest_sessions(session_feed).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    first = sessions.groupBy("user_id").agg(
        F.min_by(F.struct("created_at", "utm_source", "utm_campaign"), F.struct("created_at", "website_session_id")).alias("f")
    ).select(
        "user_id",
        F.trunc(F.to_date("f.created_at"), "month").alias("cohort_month"),
        F.col("f.utm_source").alias("utm_source"),
        F.col("f.utm_campaign").alias("utm_campaign"),
    )
    active = sessions.select("user_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    joined = first.join(active, "user_id", "inner").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    keys = ["cohort_month", "utm_source", "utm_campaign"]
    counts = joined.groupBy(*keys, "months_since").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = first.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort_users"))
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    return counts.alias("c").join(sizes.alias("s"), cond, "inner").select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        "months_since",
        "active_users",
        "cohort_users",
        ratio("active_users", "cohort_users").alias("retention"),
    )
