"""Runnable jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the typed landing tables
(``session_feed``, ``order_feed``, ``product_feed``, ``product_dim``, ``raw_lines`` as
``<name>.parquet``) and returns a DataFrame. Jobs that write tables create a fresh
database under the session's checkpoint folder, so runs never collide, and return
what they wrote as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.feeds import ORDERS, PRODUCTS, SESSIONS, Feed
from daymark.functions.columns import as_date, date_lit, ingestion_time, on_day, year_month
from daymark.operators.dedupe import dedupe_by_key, latest_orders, latest_sessions, product_in_file_order
from daymark.operators.merge import merge_on_condition
from daymark.plans import anomalies, attribution, catalogue, kpis, reach, recommend, withdrawal
from daymark.plans import loaders as L
from daymark.plans import metrics as M
from daymark.plans import reports as R
from daymark.plans import warehouse as W
from daymark.plans.nights import catch_up, refresh_day
from daymark.plans.publish import derby_memory_url, publish, read_published
from daymark.sources.landing import LinesLanding, MissingLandingFile, TableLanding

SESSION_FACT_COLUMNS = [
    "website_session_id", "created_at", "user_id", "is_repeat_session", "utm_source", "utm_campaign",
    "utm_content", "device_type", "http_referer", "year_month", "file_date", "ingestion_date",
]
ORDER_FACT_COLUMNS = [
    "order_id", "created_at", "website_session_id", "user_id", "product_Id", "amount",
    "year_month", "file_date", "ingestion_date",
]
PRODUCT_COLUMNS = ["product_Id", "created_at", "product_name", "list_price", "ingestion_date"]


@dataclass
class Tables:
    """Readers for the landed tables in one folder."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def sessions(self) -> DataFrame:
        return self.read("session_feed")

    @property
    def orders(self) -> DataFrame:
        return self.read("order_feed")

    @property
    def product_feed(self) -> DataFrame:
        return self.read("product_feed")

    @property
    def price_feed(self) -> DataFrame:
        return self.read("price_feed")

    @property
    def product_dim(self) -> DataFrame:
        return self.read("product_dim")

    @property
    def raw_lines(self) -> DataFrame:
        return self.read("raw_lines")

    def landing(self, feed: Feed) -> TableLanding:
        name = {SESSIONS.label: "session_feed", ORDERS.label: "order_feed", PRODUCTS.label: "product_feed"}[feed.label]
        return TableLanding(self.spark, feed, self.path(name))

    def current_products(self) -> DataFrame:
        """The product dimension after every product file, as the daily upserts leave it."""
        return L.dimension_after(self.product_dim, self.product_feed)


def _fresh(spark: SparkSession) -> W.Warehouse:
    return W.prepare_warehouse(spark, W.new_warehouse(spark))


# ---------------------------------------------------------------- metrics

def daily_campaign_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, distinct visitors, repeat and new sessions per day, source and campaign."""
    return M.daily_campaign_traffic(Tables(spark, root).sessions)


def daily_campaign_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, converted sessions, orders, revenue and rates per day, source and campaign."""
    t = Tables(spark, root)
    return M.daily_campaign_sales(t.sessions, t.orders)


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, sessions and average amount per day and product, with current names."""
    t = Tables(spark, root)
    return M.daily_product_sales(t.orders, t.current_products())


def daily_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """One headline row per day: sessions, visitors, orders, revenue, conversion and order value."""
    t = Tables(spark, root)
    return M.daily_kpi_summary(t.sessions, t.orders)


def daily_device_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conversions, orders and revenue per day and device type."""
    t = Tables(spark, root)
    return M.daily_device_conversion(t.sessions, t.orders)


def daily_referer_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders and revenue per day and referring host (no referrer is its own row)."""
    t = Tables(spark, root)
    return M.daily_referer_traffic(t.sessions, t.orders)


def utm_content_performance(spark: SparkSession, root: str) -> DataFrame:
    """Whole-period performance of each ad creative within its source and campaign."""
    t = Tables(spark, root)
    return M.utm_content_performance(t.sessions, t.orders)


def new_vs_repeat_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, conversions, orders and revenue per day for first-time and returning visitors."""
    t = Tables(spark, root)
    return M.new_vs_repeat_conversion(t.sessions, t.orders)


def monthly_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sessions, visitors, conversions, orders and revenue per source and campaign."""
    t = Tables(spark, root)
    return M.monthly_campaign_summary(t.sessions, t.orders)


def campaign_traffic_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orders and revenue per day, source and campaign with subtotals and a grand total."""
    t = Tables(spark, root)
    return M.campaign_traffic_rollup(t.sessions, t.orders)


def cumulative_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per source with its running month-to-date total."""
    t = Tables(spark, root)
    return M.cumulative_monthly_revenue(t.sessions, t.orders)


def weekly_campaign_growth(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week sessions and revenue per source and campaign."""
    t = Tables(spark, root)
    return M.weekly_campaign_growth(t.sessions, t.orders)


def rolling_7day_campaign_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day sessions and orders per day, source and campaign."""
    t = Tables(spark, root)
    return M.rolling_7day_campaign_sessions(t.sessions, t.orders)


def untagged_traffic_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's sessions and revenue without a source tag (tracking quality)."""
    t = Tables(spark, root)
    return M.untagged_traffic_share(t.sessions, t.orders)


def hourly_traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and conversion by weekday, hour and device over the whole period."""
    t = Tables(spark, root)
    return M.hourly_traffic_profile(t.sessions, t.orders)


def first_touch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's orders and revenue credited to the tags of their first session."""
    t = Tables(spark, root)
    return M.first_touch_revenue(t.sessions, t.orders)


def user_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor: sessions, orders, revenue, first and last activity."""
    t = Tables(spark, root)
    return M.user_order_summary(t.sessions, t.orders)


def top_products_per_campaign(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the most revenue per source and campaign, ties kept."""
    t = Tables(spark, root)
    return M.top_products_per_campaign(t.sessions, t.orders, t.current_products())


def top_users_by_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The visitors with the most sessions per month (ten ranks, ties kept)."""
    t = Tables(spark, root)
    return M.top_users_by_sessions(t.sessions, t.orders)


def session_to_order_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Exact median and upper-quartile minutes from session start to order per campaign."""
    t = Tables(spark, root)
    return M.session_to_order_minutes(t.sessions, t.orders)


def order_amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentile and mean order amount per month."""
    return M.order_amount_percentiles(Tables(spark, root).orders)


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One row per session: credited orders, revenue and whether it converted."""
    t = Tables(spark, root)
    return M.session_outcomes(t.sessions, t.orders)


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Each order with its session's tags and its product's current name."""
    t = Tables(spark, root)
    return M.enrich_orders(t.sessions, t.orders, t.current_products())


def product_first_sale(spark: SparkSession, root: str) -> DataFrame:
    """Per product: creation date, first order, days between, lifetime orders and revenue."""
    t = Tables(spark, root)
    return M.product_first_sale(t.orders, t.current_products())


def dedupe_sessions_latest(spark: SparkSession, root: str) -> DataFrame:
    """The session feed reduced to the most recently delivered version of each session."""
    return latest_sessions(Tables(spark, root).sessions)


def dedupe_orders_latest(spark: SparkSession, root: str) -> DataFrame:
    """The order feed reduced to the most recently delivered version of each order."""
    return latest_orders(Tables(spark, root).orders)


def multi_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Revenue shared among all channels on paths to orders, by the conversions lost without each."""
    t = Tables(spark, root)
    return attribution.multi_touch_attribution(spark, t.sessions, t.orders)


def last_touch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue credited to the channel that last brought the buyer to the shop."""
    t = Tables(spark, root)
    return attribution.last_touch_revenue(t.sessions, t.orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products with common buyers and their lift."""
    return catalogue.products_bought_together(Tables(spark, root).orders)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product's list prices with the dates between which they held."""
    t = Tables(spark, root)
    return catalogue.product_price_history(t.price_feed, t.product_feed)


def recommend_products(spark: SparkSession, root: str, before: str = "2024-09-01") -> DataFrame:
    """Ten products for each buyer, learned from all orders before a day."""
    return recommend.recommend_products(Tables(spark, root).orders, before)


def price_change_effect(spark: SparkSession, root: str) -> DataFrame:
    """How each price change moved a product's share of all orders."""
    t = Tables(spark, root)
    return catalogue.price_change_effect(t.price_feed, t.product_feed, t.orders)


def traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a channel's sessions surged or broke down against the same weekday before."""
    return anomalies.traffic_anomalies(Tables(spark, root).sessions)


def visitor_reach(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Visitors that channels reached and share in a period, from stored sketches of each day."""
    wh = W.new_warehouse(spark)
    W.create_database(spark, wh)
    reach.store_sketches(spark, wh.table("visitor_sketches"), reach.visitor_sketches(Tables(spark, root).sessions))
    return reach.visitor_reach(spark.table(wh.table("visitor_sketches")), start, end)


def refresh_published_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Publish the headline figures, then bring them up to date with the last landing date.

    Returns which days each landing date changed, with the figures before and after.
    """
    t = Tables(spark, root)
    wh = W.new_warehouse(spark)
    W.create_database(spark, wh)
    W.checkpoint_root(spark)
    changes = kpis.kpi_changes(t.sessions, t.orders).checkpoint()
    newest = F.col("file_date") == changes.agg(F.max("file_date")).first()[0]
    for landed in (changes.where(~newest), changes.where(newest)):
        kpis.publish_changed_days(spark, wh.table("daily_kpis"), landed)
    return changes


# ---------------------------------------------------------------- reports

def feed_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per session file: rows, distinct sessions, null counts, exact repeats, off-day rows."""
    return R.feed_quality_profile(Tables(spark, root).sessions)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per session file: rows landed, loaded, rejected by reason, and landed in other files."""
    return R.load_reconciliation(Tables(spark, root).sessions)


def late_session_report(spark: SparkSession, root: str) -> DataFrame:
    """How late session rows arrive: rows per event day and arrival lag, with shares."""
    return R.late_session_report(Tables(spark, root).sessions)


def duplicate_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Session ids delivered more than once, with rows, files and distinct versions."""
    return R.duplicate_session_report(Tables(spark, root).sessions)


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose session id is missing or never arrived, which attribution would drop."""
    t = Tables(spark, root)
    return R.orphan_orders(t.orders, t.sessions)


def unknown_product_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders naming a product found in no product file and not in the initial dimension."""
    t = Tables(spark, root)
    return R.unknown_product_orders(t.orders, t.product_dim, t.product_feed)


def recompute_repeat_flags(spark: SparkSession, root: str) -> DataFrame:
    """Sessions whose stored repeat flag is missing or contradicts the visitor's history."""
    return R.recompute_repeat_flags(Tables(spark, root).sessions)


def distinct_utm_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each tag column with their row counts, NULL included."""
    return R.distinct_utm_values(Tables(spark, root).sessions)


def product_merge_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per product file in date order: rows rejected, superseded, inserted, updated, unchanged."""
    t = Tables(spark, root)
    return R.product_merge_counts(t.product_feed, t.product_dim)


def quarantine_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """Status of every product file row; null-key and superseded rows go to a quarantine table."""
    t = Tables(spark, root)
    wh = _fresh(spark)
    status = R.product_row_status(t.product_feed)
    name = wh.table("product_quarantine")
    W.create_table(spark, name, status.schema)
    W.append(spark, status.where(F.col("status") != "loaded"), name)
    return status.select("product_Id", "created_at", "product_name", "list_price", "file_date", "status", "reason")


# ---------------------------------------------------------------- loads

def _latest_day(landing: TableLanding) -> dt.date:
    return landing.bounds()[1]


def _fact_day(spark: SparkSession, root: str, feed: Feed, by: str, day=None) -> DataFrame:
    t = Tables(spark, root)
    wh = _fresh(spark)
    landing = t.landing(feed)
    day = as_date(day) if day else _latest_day(landing)
    L.load_fact_day(spark, wh, feed, landing, day, by=by)
    L.load_fact_day(spark, wh, feed, landing, day, by=by)
    fact = spark.table(wh.table(feed.table))
    cols = SESSION_FACT_COLUMNS if feed is SESSIONS else ORDER_FACT_COLUMNS
    if by == "file_date":
        return fact.where(F.col("file_date") == date_lit(day)).select(*cols)
    return fact.where(F.col("year_month") == year_month(date_lit(day))).where(on_day(feed.time_column, day)).select(*cols)


def load_sessions_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Load the latest session file twice (first load, then a rerun) and return its day."""
    return _fact_day(spark, root, SESSIONS, "event_date", day)


def load_sessions_by_file_date(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Load the latest session file twice keyed by delivering file; return that file's rows."""
    return _fact_day(spark, root, SESSIONS, "file_date", day)


def load_orders_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Load the latest order file twice (first load, then a rerun) and return its day."""
    return _fact_day(spark, root, ORDERS, "event_date", day)


def _backfilled(spark: SparkSession, root: str, feed: Feed, wh: W.Warehouse | None = None, start=None, end=None):
    t = Tables(spark, root)
    wh = wh or _fresh(spark)
    L.backfill_fact(spark, wh, feed, t.landing(feed), start, end)
    return wh


def backfill_sessions_range(spark: SparkSession, root: str) -> DataFrame:
    """Load every session file into an empty fact in one job; return the fact."""
    wh = _backfilled(spark, root, SESSIONS)
    return spark.table(wh.table(SESSIONS.table)).select(*SESSION_FACT_COLUMNS)


def backfill_orders_range(spark: SparkSession, root: str) -> DataFrame:
    """Load every order file into an empty fact in one job; return the fact."""
    wh = _backfilled(spark, root, ORDERS)
    return spark.table(wh.table(ORDERS.table)).select(*ORDER_FACT_COLUMNS)


def _seeded(spark: SparkSession, t: Tables) -> W.Warehouse:
    wh = _fresh(spark)
    L.seed_dimension(spark, wh, t.product_dim)
    return wh


def load_products_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Apply the latest product file to the initial dimension, twice, and return the dimension."""
    t = Tables(spark, root)
    wh = _seeded(spark, t)
    landing = t.landing(PRODUCTS)
    day = as_date(day) if day else _latest_day(landing)
    L.load_products_day(spark, wh, landing, day)
    L.load_products_day(spark, wh, landing, day)
    return spark.table(wh.table(PRODUCTS.table)).select(*PRODUCT_COLUMNS)


def backfill_products_range(spark: SparkSession, root: str) -> DataFrame:
    """Apply every product file to the initial dimension in date order; return it."""
    t = Tables(spark, root)
    wh = _seeded(spark, t)
    L.backfill_products(spark, wh, t.landing(PRODUCTS))
    return spark.table(wh.table(PRODUCTS.table)).select(*PRODUCT_COLUMNS)


def merge_products_new_columns(spark: SparkSession, root: str, since: str = "2024-07-01") -> DataFrame:
    """Upsert priced product rows into the dimension, adding ``list_price`` to it."""
    t = Tables(spark, root)
    wh = _seeded(spark, t)
    rows = t.product_feed.where((F.col("file_date") >= date_lit(since)) & F.col("product_Id").isNotNull())
    order = (F.col("file_date").desc_nulls_last(), *product_in_file_order(with_price=True))
    source = dedupe_by_key(rows, ["product_Id"], order).drop("file_date").withColumn("ingestion_date", ingestion_time())
    L.upsert_dimension(spark, wh.table(PRODUCTS.table), source)
    return spark.table(wh.table(PRODUCTS.table)).select(
        "product_Id", "created_at", "product_name", "ingestion_date", "list_price"
    )


def list_fact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Month partitions of the backfilled sessions fact with rows, sessions and days covered."""
    wh = _backfilled(spark, root, SESSIONS)
    fact = spark.table(wh.table(SESSIONS.table))
    day = F.to_date("created_at")
    return fact.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("website_session_id").alias("sessions"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.count_distinct(day).alias("days"),
    )


def purge_user_sessions(spark: SparkSession, root: str, users=(42,), wh: W.Warehouse | None = None) -> DataFrame:
    """Delete the given visitors' sessions from the fact in ``wh``, rewriting only their months.

    Without ``wh`` a new fact is first loaded from the feed.
    """
    wh = wh or _backfilled(spark, root, SESSIONS)
    name = wh.table(SESSIONS.table)
    L.purge_rows(spark, name, F.col("user_id").isin(list(users)))
    return spark.table(name).select(*SESSION_FACT_COLUMNS)


def overwrite_session_months(
    spark: SparkSession, root: str, months=(202405, 202406), wh: W.Warehouse | None = None
) -> DataFrame:
    """Make two months of the fact in ``wh`` hold exactly the deduplicated feed's rows for them.

    Only those months are rewritten (a month the batch leaves empty is dropped); every
    other month keeps its files. Without ``wh`` a new fact is first loaded from the feed.
    """
    t = Tables(spark, root)
    wh = wh or _backfilled(spark, root, SESSIONS)
    name = wh.table(SESSIONS.table)
    batch = (
        latest_sessions(t.sessions)
        .withColumn("year_month", year_month("created_at"))
        .where(F.col("year_month").isin(list(months)))
        .withColumn("ingestion_date", ingestion_time())
    )
    W.replace_partitions(spark, batch, name, set(months))
    return spark.table(name).select(*SESSION_FACT_COLUMNS)


def upsert_session_corrections(spark: SparkSession, root: str, cut: str = "2024-07-01") -> DataFrame:
    """Merge later session deliveries into earlier ones on (session id, month)."""
    t = Tables(spark, root)
    feed = t.sessions
    before = latest_sessions(feed.where(F.col("file_date") < date_lit(cut)))
    after = latest_sessions(feed.where(F.col("file_date") >= date_lit(cut)))
    target = before.where(F.col("created_at").isNotNull()).withColumn("year_month", year_month("created_at"))
    source = after.where(F.col("created_at").isNotNull()).withColumn("year_month", year_month("created_at"))
    cond = "tgt.website_session_id = src.website_session_id AND tgt.year_month = src.year_month"
    merged = merge_on_condition(target, source, cond)
    wh = _fresh(spark)
    name = wh.table("sessions_merged")
    W.create_table(spark, name, merged.schema, "year_month")
    W.append(spark, merged, name)
    return spark.table(name).select(*[c for c in target.columns])


def log_load_failures(
    spark: SparkSession, root: str, start: str = "2024-03-01", end: str = "2024-11-07"
) -> DataFrame:
    """Log every requested day without a landing file, for each feed."""
    from daymark.functions.columns import days_between

    t = Tables(spark, root)
    wh = _fresh(spark)
    days = days_between(start, end)
    for feed in (SESSIONS, ORDERS, PRODUCTS):
        try:
            L.check_requested_days(spark, wh, feed, t.landing(feed), days, raise_on_missing=True)
        except MissingLandingFile:
            continue  # logged; the other feeds are checked too
    return spark.table(wh.table(W.LOG_TABLE))


def _common_latest_day(t: Tables) -> dt.date:
    """The latest day with a session file and an order file; a night needs no product file."""
    days = set(t.landing(SESSIONS).present_days()) & set(t.landing(ORDERS).present_days())
    if not days:
        raise MissingLandingFile("no day has both a session and an order file")
    return max(days)


def nightly_refresh(spark: SparkSession, root: str, day=None, url: str | None = None) -> DataFrame:
    """Bring new tables up to the day before, then run :func:`refresh_day` on them."""
    t = Tables(spark, root)
    day = as_date(day) if day else _common_latest_day(t)
    wh = _seeded(spark, t)
    landings = {f.label: t.landing(f) for f in (SESSIONS, ORDERS, PRODUCTS)}
    first = {label: landing.bounds()[0] for label, landing in landings.items()}
    before = day - dt.timedelta(days=1)
    for feed in (SESSIONS, ORDERS):
        if first[feed.label] <= before:
            L.backfill_fact(spark, wh, feed, landings[feed.label], first[feed.label], before)
    if first[PRODUCTS.label] <= before:
        L.backfill_products(spark, wh, landings[PRODUCTS.label], first[PRODUCTS.label], before)
    return refresh_day(spark, wh, landings, day, url or derby_memory_url(wh.database))


def catch_up_nights(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Load the history once, then every night of raw landing files onto it; return each night's row counts."""
    t = Tables(spark, root)
    wh = _seeded(spark, t)
    L.backfill_products(spark, wh, t.landing(PRODUCTS))
    for feed in (SESSIONS, ORDERS):
        L.backfill_fact(spark, wh, feed, t.landing(feed))
    landings = {f.label: LinesLanding(spark, f, t.raw_lines) for f in (PRODUCTS, SESSIONS, ORDERS)}
    return catch_up(spark, wh, landings, url or derby_memory_url(wh.database))


def withdraw_deliveries(
    spark: SparkSession, root: str, start="2024-08-05", end="2024-08-11", wh: W.Warehouse | None = None,
) -> DataFrame:
    """Load everything, then undo the files of a week in every table; return the rows withdrawn.

    With ``wh`` its tables are used as they are.
    """
    t = Tables(spark, root)
    if wh is None:
        wh = _seeded(spark, t)
        L.backfill_products(spark, wh, t.landing(PRODUCTS))
        for feed in (SESSIONS, ORDERS):
            L.backfill_fact(spark, wh, feed, t.landing(feed))
    return withdrawal.withdraw_deliveries(spark, wh, t.product_dim, t.landing(PRODUCTS), start, end)


def publish_metrics(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """Publish the daily campaign sales twice (the rerun replaces) and read them back."""
    t = Tables(spark, root)
    metrics = M.daily_campaign_sales(t.sessions, t.orders)
    url = url or derby_memory_url(W.new_warehouse(spark).database)
    publish(metrics, url, "daily_campaign_sales")
    publish(metrics, url, "daily_campaign_sales")
    return read_published(spark, url, "daily_campaign_sales")


# ---------------------------------------------------------------- raw landing lines

def parse_session_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed session rows from the raw landing lines, as the declared-schema read gives them."""
    from daymark.sources.raw_lines import parse_lines

    return parse_lines(Tables(spark, root).raw_lines, SESSIONS)


def parse_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order rows from the raw landing lines, as the declared-schema read gives them."""
    from daymark.sources.raw_lines import parse_lines

    return parse_lines(Tables(spark, root).raw_lines, ORDERS)


def parse_product_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed product rows from the raw landing lines, bound by position."""
    from daymark.sources.raw_lines import parse_lines

    return parse_lines(Tables(spark, root).raw_lines, PRODUCTS)


def check_landing_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each raw landing file's header checked against its feed's declared columns."""
    from daymark.sources.raw_lines import check_headers

    return check_headers(Tables(spark, root).raw_lines)


def quarantine_session_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split raw session lines into clean and quarantined; quarantine to a table, load the clean."""
    from daymark.sources.raw_lines import quarantine_sessions

    wh = _fresh(spark)
    marked = quarantine_sessions(Tables(spark, root).raw_lines)
    name = wh.table("sessions_quarantine")
    bad = marked.where(F.col("status") == "quarantined").select("file_path", "line_no", "reason", "line", "file_date")
    W.create_table(spark, name, bad.schema, "file_date")
    W.append(spark, bad, name)
    clean = marked.where(F.col("status") == "clean")
    days = [r[0] for r in clean.select("file_date").distinct().collect()]
    L.replace_fact_days(spark, wh.table(SESSIONS.table), L.fact_rows(SESSIONS, clean), days)
    return marked.select("file_path", "line_no", "status", "reason", "line")


# ---------------------------------------------------------------- approximate and learned

def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Exact sessions and approximate distinct visitors per day and source."""
    from daymark.plans.approx import approx_daily_users as run

    return run(Tables(spark, root).sessions)


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order amount quantiles per source with bounded rank error."""
    from daymark.plans.approx import approx_order_amount_quantiles as run

    t = Tables(spark, root)
    return run(t.sessions, t.orders)


def approx_top_referer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The twenty referring hosts with the most sessions."""
    from daymark.plans.approx import approx_top_referer_hosts as run

    return run(Tables(spark, root).sessions)


def predict_session_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Conversion probability of each session from September on, learned from earlier ones."""
    from daymark.plans.models import predict_session_conversion as run

    t = Tables(spark, root)
    return run(t.sessions, t.orders)


def forecast_campaign_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions per source and campaign for the four weeks after the history."""
    from daymark.plans.models import forecast_campaign_sessions as run

    return run(Tables(spark, root).sessions)


# ---------------------------------------------------------------- single operators over the feeds

def project_session_columns(spark: SparkSession, root: str) -> DataFrame:
    """The nine declared session columns of every landed row, in declared order."""
    from daymark.functions.columns import project_columns

    return project_columns(Tables(spark, root).sessions, SESSIONS.columns)


def sessions_with_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Every landed session row with its ``year_month`` (yyyyMM of created_at)."""
    from daymark.functions.columns import derive_year_month

    return derive_year_month(Tables(spark, root).sessions.select(*SESSIONS.columns, "file_date"))


def sessions_partition_last(spark: SparkSession, root: str) -> DataFrame:
    """Session rows shaped for the partitioned fact: the partition column moved to the end."""
    from daymark.functions.columns import derive_year_month, partition_column_last

    df = derive_year_month(Tables(spark, root).sessions.select(*SESSIONS.columns))
    df = df.select("year_month", *SESSIONS.columns)
    return partition_column_last(df, "year_month")


def stamped_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every landed session row with its file date, stamped with the load time."""
    from daymark.functions.columns import stamp_ingestion_time

    return stamp_ingestion_time(Tables(spark, root).sessions.select(*SESSIONS.columns, "file_date"))


def stamped_latest_file(spark: SparkSession, root: str) -> DataFrame:
    """The latest session file's rows stamped with their file date and the load time."""
    from daymark.functions.columns import stamp_file_date, stamp_ingestion_time

    landing = Tables(spark, root).landing(SESSIONS)
    day = _latest_day(landing)
    batch = landing.day(day).select(*SESSIONS.columns)
    return stamp_ingestion_time(stamp_file_date(batch, day))


def sessions_on_latest_day(spark: SparkSession, root: str) -> DataFrame:
    """Landed session rows whose start falls on the latest file date, whatever their file."""
    from daymark.functions.columns import filter_event_day

    t = Tables(spark, root)
    day = _latest_day(t.landing(SESSIONS))
    return filter_event_day(t.sessions, "created_at", day)


def product_file_survivors(spark: SparkSession, root: str) -> DataFrame:
    """One product row per key and file: latest creation date, then greatest name."""
    from daymark.operators.dedupe import product_survivors

    return product_survivors(Tables(spark, root).product_feed, per_file=True)


def distinct_traffic_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distinct utm_source values of the session feed, NULL included."""
    from daymark.operators.dedupe import distinct_values

    return distinct_values(Tables(spark, root).sessions, "utm_source")


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """The initial dimension upserted with every product file (type 1), as a DataFrame."""
    return Tables(spark, root).current_products().select(*PRODUCT_COLUMNS)


def create_products_on_first_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the current product dimension to a table that does not exist yet; it is created."""
    wh = W.new_warehouse(spark)
    W.create_database(spark, wh)
    name = wh.table("products_by_creation_date")
    W.write_or_create(spark, Tables(spark, root).current_products(), name, partition_by="created_at")
    return spark.table(name).select(*PRODUCT_COLUMNS)


def order_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order file: rows landed, loaded and rejected by reason, and rows landed in other files."""
    return R.load_reconciliation(Tables(spark, root).orders, key="order_id")


def late_order_report(spark: SparkSession, root: str) -> DataFrame:
    """How late order rows arrive: per event day and lag, rows, distinct orders and share."""
    return R.late_order_report(Tables(spark, root).orders)


def product_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per product file and key it carries: inserted, updated or unchanged, with old and new values."""
    t = Tables(spark, root)
    return R.product_changes(t.product_feed, t.product_dim)


def campaign_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-touch month, source and campaign: visitors active N months later and the share."""
    return M.campaign_cohort_retention(Tables(spark, root).sessions)
