"""Approximate metrics: bounded memory per group, bounded error.

* Distinct visitors use HyperLogLog++ (``approx_count_distinct``); a group's sketch is
  a few kilobytes however many rows it holds, and sketches merge map-side.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary); with
  accuracy ``A`` the rank error is at most ``n / A``.
* Heavy referrer hosts are counted exactly: a host-level count combines map-side into
  one row per host and task, which is already cheaper than any sketch would be, and
  only the top rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.tags import referer_host
from daymark.plans.metrics import credited_orders, metric_sessions


def approx_daily_users(session_feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sessions (exact) and distinct visitors (HyperLogLog++, relative error ``rsd``) per day and source."""
    return metric_sessions(session_feed).groupBy("day", "utm_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def approx_order_amount_quantiles(session_feed: DataFrame, order_feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of credited order amounts per source (rank error <= n/accuracy)."""
    orders = credited_orders(session_feed, order_feed).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "utm_source",
            "orders",
            F.col("q")[0].alias("q50"),
            F.col("q")[1].alias("q90"),
            F.col("q")[2].alias("q99"),
        )
    )


def approx_top_referer_hosts(session_feed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` referring hosts with the most sessions over the whole period."""
    hosts = (
        metric_sessions(session_feed)
        .withColumn("referer_host", referer_host())
        .where(F.col("referer_host").isNotNull())
        .groupBy("referer_host")
        .agg(F.count(F.lit(1)).alias("approx_sessions"))
    )
    return hosts.orderBy(F.col("approx_sessions").desc(), F.col("referer_host")).limit(k)
