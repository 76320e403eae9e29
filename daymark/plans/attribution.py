"""Crediting revenue to campaigns along visitors' paths.

A visitor's sessions are put in order a day at a time, and days are linked through one row
per visitor and day. So an account with a tenth of all sessions is spread over as many
tasks as it has active days.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.operators.dedupe import latest_orders, latest_sessions
from daymark.plans.metrics import money, session_outcomes

CHANNEL = ["utm_source", "utm_campaign"]
CREDITS = "utm_source string, utm_campaign string, sessions bigint, conversions bigint, removal_effect double, revenue_credit double"
#: Channels whose links fit the driver: a square of doubles.
MOST_CHANNELS = 5000


def path_steps(sessions: DataFrame) -> DataFrame:
    """How often each step occurs on the visitors' paths: ``origin``, ``target`` and ``n``.

    A step leads from a channel, or from the start (null), to the next session's channel. The
    end of a path is a step to null: ``converted`` tells orders from visitors who never came back.
    """
    rows = sessions.select(
        "user_id", F.to_date("created_at").alias("day"), F.struct("created_at", "website_session_id").alias("place"),
        F.struct(*CHANNEL).alias("channel"), "converted")
    here = F.struct("channel", "converted")
    rows = rows.withColumn("before", F.lag(here).over(Window.partitionBy("user_id", "day").orderBy("place")))
    days = rows.groupBy("user_id", "day").agg(
        F.min_by("channel", "place").alias("channel"), F.max_by(here, "place").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("day")
    days = days.select("channel", "last", F.lag("last").over(in_order).alias("before"), F.lead("day").over(in_order).alias("next"))
    origin = F.when(~F.col("before.converted"), F.col("before.channel")).alias("origin")
    ongoing, never = F.lit(False).alias("converted"), F.lit(None).cast(rows.schema["channel"].dataType).alias("target")
    steps = (
        rows.where("before is not null").select(origin, F.col("channel").alias("target"), ongoing)
        .unionAll(days.select(origin, F.col("channel").alias("target"), ongoing))
        .unionAll(rows.where("converted").select(F.col("channel").alias("origin"), never, "converted"))
        .unionAll(days.where("next is null and not last.converted").select(F.col("last.channel").alias("origin"), never, ongoing))
    )
    return steps.groupBy("origin", "target", "converted").agg(F.count("*").alias("n"))


def removal_effects(counts: np.ndarray, conversions: np.ndarray, losses: np.ndarray) -> np.ndarray:
    """The share of conversions that would be lost if every step into a channel led nowhere.

    ``counts`` holds steps between channels, its first row those from the start; the others
    hold each channel's steps to an order and to nothing. A conversion is lost with a channel
    if its path visits it, so the loss is the chance to get there times the chance to convert
    from there.
    """
    onward = counts / np.maximum(counts.sum(axis=1) + np.r_[0, conversions + losses], 1)[:, None]
    between = onward[1:]
    buys = conversions / np.maximum(counts[1:].sum(axis=1) + conversions + losses, 1)
    visits = np.linalg.inv(np.eye(len(buys)) - between)
    from_channel = visits @ buys
    total = onward[0] @ from_channel
    if total == 0:
        return np.zeros(len(buys))
    effects = (onward[0] @ visits) / np.diag(visits) * from_channel / total
    return np.where(effects < 1e-12, 0.0, effects)


def multi_touch_attribution(spark: SparkSession, session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Revenue shared among the channels on paths to orders, by the conversions that each is needed for.

    Sessions without a visitor or a time are left out. Without any conversion the effects and
    credits are null. The steps are counted on the cluster; the driver solves for at most
    ``MOST_CHANNELS`` channels.
    """
    sessions = session_outcomes(session_feed, order_feed).where("user_id is not null and created_at is not null")
    totals = sessions.groupBy(*CHANNEL).agg(
        F.count("*").alias("sessions"), F.count_if("converted").alias("conversions"), F.sum("revenue").alias("revenue"))
    rows = totals.limit(MOST_CHANNELS + 1).collect()
    if len(rows) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} channels; group small campaigns first")
    number = {(r.utm_source, r.utm_campaign): i for i, r in enumerate(rows)}
    counts, losses = np.zeros((len(rows) + 1, len(rows))), np.zeros(len(rows))
    conversions = np.array([r.conversions for r in rows], dtype=float)
    for step in path_steps(sessions).collect():
        origin = 0 if step.origin is None else number[tuple(step.origin)] + 1
        if step.target is not None:
            counts[origin, number[tuple(step.target)]] += step.n
        elif not step.converted:
            losses[origin - 1] += step.n
    if not conversions.sum():
        return spark.createDataFrame([(*c, rows[i].sessions, 0, None, None) for c, i in number.items()], CREDITS)
    effects = removal_effects(counts, conversions, losses)
    credits = float(sum(r.revenue for r in rows)) * effects / effects.sum()
    return spark.createDataFrame(
        [(*c, rows[i].sessions, rows[i].conversions, float(effects[i]), float(credits[i])) for c, i in number.items()], CREDITS)


def last_touch_revenue(session_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per channel that last brought the buyer to the shop before the order.

    An order goes to its visitor's latest session with a source tag that began no later;
    orders without one stand in a row without tags.
    """
    sessions = latest_sessions(session_feed).where("user_id is not null and created_at is not null and utm_source is not null")
    orders = latest_orders(order_feed).where("user_id is not null")
    visits = sessions.select(
        "user_id", "created_at", F.lit(False).alias("is_order"), F.col("website_session_id").alias("number"),
        F.struct(*CHANNEL).alias("channel"), F.lit(None).cast("decimal(12,2)").alias("amount"))
    bought = orders.select(
        "user_id", "created_at", F.lit(True).alias("is_order"), F.lit(0.0).alias("number"),
        F.lit(None).cast(visits.schema["channel"].dataType).alias("channel"), "amount")
    events = visits.unionByName(bought).withColumn("day", F.to_date("created_at"))
    so_far = Window.partitionBy("user_id", "day").orderBy("created_at", "is_order", "number").rowsBetween(Window.unboundedPreceding, 0)
    placed = events.withColumn("today", F.last("channel", ignorenulls=True).over(so_far)).where("is_order")
    days = events.groupBy("user_id", "day").agg(
        F.max_by("channel", F.when(~F.col("is_order"), F.struct("created_at", "number"))).alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("user_id", "day", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    credited = placed.join(earlier, ["user_id", "day"]).select("user_id", "amount", F.coalesce("today", "earlier").alias("channel"))
    return credited.groupBy("channel.utm_source", "channel.utm_campaign").agg(
        F.count("*").alias("orders"), F.count_distinct("user_id").alias("buyers"), money(F.sum("amount")).alias("revenue"))
