"""Learning from the session history: conversion scoring and session forecasts.

Both run on Spark: features are built with DataFrame expressions, the classifier is
Spark ML's logistic regression (distributed gradient steps over partitions), and the
forecast is a window computation over each campaign's daily series. Nothing is
collected except model coefficients, whose number is fixed, and the totals of at most a
thousand heavy visitors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.functions.columns import date_lit
from daymark.functions.tags import referer_host
from daymark.operators.dedupe import latest_orders, latest_sessions
from daymark.plans.metrics import with_outcomes
from daymark.plans.warehouse import checkpoint_root, stored

CATEGORIES = ["utm_source", "utm_campaign", "utm_content", "device_type", "referer_host", "hour", "weekday"]
NUMBERS = ["repeat_f", "user_sessions_f", "no_user_f"]
#: A visitor with more than one in this many sessions is heavy, so there are fewer of them than this.
HEAVY_SHARE = 1000


def with_user_sessions(sessions: DataFrame) -> DataFrame:
    """Adds ``user_sessions``, the visitor's total number of sessions (0 without a visitor).

    A crawler may have a tenth of all sessions, so heavy visitors' totals are sent to the
    sessions. The others' are joined by a key that spreads the remaining rows by session.
    """
    checkpoint_root(sessions.sparkSession)
    totals = (
        sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
        .checkpoint()  # used three times
    )
    least = (totals.agg(F.sum("total")).first()[0] or 0) / HEAVY_SHARE
    heavy = totals.where(F.col("total") > least).select("user_id", F.col("total").alias("heavy_total"))
    light = totals.where(F.col("total") <= least).select(F.concat(F.lit("u"), "user_id").alias("spread"), "total")
    by_session = F.col("user_id").isNull() | F.col("heavy_total").isNotNull()
    return (
        sessions.join(F.broadcast(heavy), "user_id", "left")  # fewer than HEAVY_SHARE rows
        .withColumn("spread", F.when(by_session, F.concat(F.lit("s"), "website_session_id")).otherwise(
            F.concat(F.lit("u"), "user_id")))
        .join(light, "spread", "left")
        .withColumn("user_sessions", F.coalesce("heavy_total", "total", F.lit(0)))
        .drop("spread", "heavy_total", "total")
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Per-session inputs: tags, referrer host, time of day, weekday, repeat flag and the
    visitor's total number of sessions (heavy visitors and crawlers behave differently)."""
    inputs = {c: F.col(c) for c in CATEGORIES[:4]} | {
        "referer_host": referer_host(), "hour": F.hour("created_at"), "weekday": F.weekday("created_at")}
    return with_user_sessions(sessions).select(
        "*",
        *[F.coalesce(value.cast("string"), F.lit("<null>")).alias(f"{c}_cat") for c, value in inputs.items()],
        F.coalesce(F.col("is_repeat_session"), F.lit(-1)).cast("double").alias("repeat_f"),
        F.log1p("user_sessions").alias("user_sessions_f"),
        F.col("user_id").isNull().cast("double").alias("no_user_f"),
    )


def conversion_pipeline(slots: int = 1 << 14) -> Pipeline:
    """Hashes categories into a fixed number of slots, so no list of their values is kept."""
    hasher = FeatureHasher(inputCols=[f"{c}_cat" for c in CATEGORIES] + NUMBERS, outputCol="features", numFeatures=slots)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=100)
    return Pipeline(stages=[hasher, model])


def predict_session_conversion(session_feed: DataFrame, order_feed: DataFrame, cut: str = "2024-09-01") -> DataFrame:
    """Train on sessions before ``cut`` whether a session leads to an order; score the rest.

    Training reads its sessions several times, so outcomes and features are each worked out
    once and stored with only the columns that count.
    """
    outcomes = with_outcomes(latest_sessions(session_feed), latest_orders(order_feed)).select(
        "website_session_id", "created_at", "user_id", "is_repeat_session", *CATEGORIES[:4], "http_referer",
        F.col("converted").cast("double").alias("label"))
    feats = stored(session_features(stored(outcomes, "session-outcomes")).select(
        "website_session_id", "created_at", "label", *[f"{c}_cat" for c in CATEGORIES], *NUMBERS), "session-features")
    cut_ts = date_lit(cut).cast("timestamp_ntz")
    train = feats.where(F.col("created_at") < cut_ts)
    score = feats.where(F.col("created_at") >= cut_ts)
    model = conversion_pipeline().fit(train)
    return model.transform(score).select(
        "website_session_id", vector_to_array("probability")[1].alias("probability")
    )


def forecast_campaign_sessions(
    session_feed: DataFrame, horizon: int = 28, weeks: int = 4, until=None
) -> DataFrame:
    """Daily sessions per source and campaign for the ``horizon`` days after the history.

    Seasonal average: each forecast day gets the mean of the same weekday over the last
    ``weeks`` weeks of that campaign's zero-filled daily series, scaled by the trend: the
    daily mean of those weeks over that of up to ``weeks`` weeks before them. A campaign
    without a full week before them has no trend, and none more than halves or doubles.
    ``until`` ends the history early (for back-testing against the days after it).
    """
    daily = (
        latest_sessions(session_feed)
        .where(F.col("created_at").isNotNull())
        .withColumn("day", F.to_date("created_at"))
        .groupBy("utm_source", "utm_campaign", "day")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    if until is not None:
        daily = daily.where(F.col("day") <= date_lit(until))
    last_day = daily.agg(F.max("day")).first()[0]
    spans = daily.groupBy("utm_source", "utm_campaign").agg(F.min("day").alias("first_day")).withColumn(
        "last_day", date_lit(last_day)
    )
    grid = spans.select(
        "utm_source", "utm_campaign", "last_day",
        F.explode(F.sequence(F.greatest("first_day", F.date_sub("last_day", 2 * weeks * 7 - 1)), "last_day")).alias("day"),
    )
    keys = ["utm_source", "utm_campaign", "day"]
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"d.{k}")) for k in keys]
    series = grid.alias("g").join(daily.alias("d"), cond, "left").select(
        *[F.col(f"g.{k}").alias(k) for k in keys], "g.last_day", F.coalesce("d.sessions", F.lit(0)).alias("sessions")
    )
    age = F.datediff("last_day", "day")
    recent = age < weeks * 7
    stats = series.groupBy("utm_source", "utm_campaign", "last_day", F.weekday("day").alias("wd")).agg(
        F.avg(F.when(recent, F.col("sessions"))).alias("level")
    )
    trend = series.groupBy("utm_source", "utm_campaign").agg(
        F.avg(F.when(recent, F.col("sessions"))).alias("now"),
        F.avg(F.when(~recent, F.col("sessions"))).alias("before"),
        F.count_if(~recent).alias("days_before"),
    )
    factor = F.when((F.col("before") > 0) & (F.col("days_before") >= 7), F.least(F.lit(2.0), F.greatest(F.lit(0.5), F.col("now") / F.col("before")))).otherwise(1.0)
    horizon_days = stats.select("utm_source", "utm_campaign", "last_day").distinct().select(
        "utm_source", "utm_campaign",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("forecast_day"),
    )
    j1 = [F.col(f"h.{k}").eqNullSafe(F.col(f"s.{k}")) for k in ("utm_source", "utm_campaign")]
    out = horizon_days.alias("h").join(stats.alias("s"), j1 + [F.weekday("h.forecast_day") == F.col("s.wd")], "left")
    j2 = [F.col(f"h.{k}").eqNullSafe(F.col(f"t.{k}")) for k in ("utm_source", "utm_campaign")]
    out = out.join(trend.alias("t"), j2, "left")
    return out.select(
        F.col("h.forecast_day").alias("forecast_day"),
        F.col("h.utm_source").alias("utm_source"),
        F.col("h.utm_campaign").alias("utm_campaign"),
        (F.coalesce(F.col("s.level"), F.lit(0.0)) * factor).cast("double").alias("forecast_sessions"),
    )
