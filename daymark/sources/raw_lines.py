"""Landing files held as text lines: parsing, header checks and quarantine.

A table of ``(file_path, line_no, line)`` rows is what a landing folder looks like
before any schema is applied (``file_path`` is ``raw/<feed folder>/<yyyy-mm-dd>/<name>``).
Lines are parsed with Spark's own CSV parser (``from_csv``), so a typed row here is
exactly what the declared-schema file read produces: fields bind by position, bad
cells become NULL, short rows are padded and long rows cut. Field counts, which that
parser hides, come from the commas left when quoted stretches are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.feeds import FEEDS, SESSIONS, Feed
from daymark.sources.files import CSV_OPTIONS, csv_schema, typed_value

# A quoted stretch at the start of a field, or after the first of two doubled quotes.
QUOTED = r'(?<=^|,|")"[^"]*"'


def clean_line(col: str = "line") -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(F.col(col), "^﻿", ""), "\r$", "")


def is_blank(line: Column) -> Column:
    """True for an empty or whitespace-only line."""
    return F.regexp_like(line, F.lit(r"^\s*$"))


def feed_of(path: str = "file_path") -> Column:
    """The feed folder named in a landing path."""
    return F.split(F.col(path), "/").getItem(1)


def file_date_of(path: str = "file_path") -> Column:
    """The date folder of a landing path."""
    return F.to_date(F.split(F.col(path), "/").getItem(2))


def field_count(line: Column) -> Column:
    """How many fields the line has; commas inside quotes don't end one."""
    return F.length(F.regexp_replace(F.regexp_replace(line, QUOTED, ""), "[^,]", "")) + 1


def data_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Non-blank lines after the header of the feed's files, cleaned, with ``file_date``."""
    prefix = f"raw/{feed.folder}/"
    return (
        raw_lines.where(F.col("file_path").startswith(prefix) & (F.col("line_no") > 1))
        .withColumn("text", clean_line())
        .where(~is_blank(F.col("text")))
        .withColumn("file_date", file_date_of())
    )


def parse_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Typed rows of a feed's landing files, one per data line."""
    lines = data_lines(raw_lines, feed)
    parsed = lines.withColumn("r", F.from_csv(F.col("text"), csv_schema(feed.schema).simpleString(), CSV_OPTIONS))
    values = [typed_value(F.col(f"r.`{f.name}`"), f).alias(f.name) for f in feed.schema.fields]
    return parsed.select("file_path", "line_no", *values, "file_date")


DECLARED_HEADERS = {name: feed.columns for name, feed in FEEDS.items()}


def check_headers(raw_lines: DataFrame) -> DataFrame:
    """Per landing file: whether its header names the feed's columns in declared order.

    ``missing`` lists declared names absent from the header (declared order),
    ``unexpected`` header names that are not declared (header order), ``data_lines``
    the non-blank lines after the header.
    """
    text = clean_line()
    per_file = raw_lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, text)).alias("header_line"),
        F.sum(F.when((F.col("line_no") > 1) & ~is_blank(text), 1).otherwise(0)).cast("long").alias("data_lines"),
    )
    declared_map = F.create_map(
        *[x for name, cols in DECLARED_HEADERS.items() for x in (F.lit(name), F.array(*[F.lit(c) for c in cols]))]
    )
    header = F.split(F.col("header_line"), ",")
    out = per_file.select(
        "file_path",
        feed_of().alias("feed"),
        file_date_of().alias("file_date"),
        F.when(F.col("header_line").isNull(), F.array().cast("array<string>")).otherwise(header).alias("header"),
        declared_map[feed_of()].alias("declared"),
        "data_lines",
    )
    declared = F.coalesce(F.col("declared"), F.array().cast("array<string>"))
    return out.select(
        "file_path",
        "feed",
        "file_date",
        (F.col("declared").isNotNull() & (F.col("header") == declared)).alias("header_ok"),
        F.filter(declared, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(declared, c)).alias("unexpected"),
        "data_lines",
    )


class HeaderMismatch(ValueError):
    """A landing file's header does not match its feed's declared columns."""


def require_headers(raw_lines: DataFrame, feed: Feed) -> None:
    """Fail when any of the feed's files has a header that is not ok."""
    bad = (
        check_headers(raw_lines.where(F.col("file_path").startswith(f"raw/{feed.folder}/")))
        .where(~F.col("header_ok"))
        .select("file_path")
        .orderBy("file_path")
        .collect()
    )
    if bad:
        raise HeaderMismatch("header does not match declared columns: " + ", ".join(r[0] for r in bad))


def quarantine_sessions(raw_lines: DataFrame) -> DataFrame:
    """Each session data line as clean or quarantined, with the first reason that applies.

    Reasons in order: ``field_count`` (not nine fields), ``null_key`` (id empty or not a
    number), ``bad_value`` (a non-empty time, user or flag that does not parse),
    ``null_time`` (time empty), ``off_day`` (time not on the file's day). The text
    ``NULL`` is a valid string value.
    """
    lines = data_lines(raw_lines, SESSIONS)
    typed = lines.select(
        "file_path",
        "line_no",
        "line",
        "file_date",
        field_count(F.col("text")).alias("fields"),
        F.from_csv(F.col("text"), ", ".join(f"`{c}` string" for c in SESSIONS.columns), CSV_OPTIONS).alias("f"),
        F.from_csv(F.col("text"), SESSIONS.schema.simpleString(), CSV_OPTIONS).alias("r"),
    )
    f = F.col("f")

    def empty(i: int) -> Column:
        return F.coalesce(f[SESSIONS.columns[i]], F.lit("")) == ""

    def unparsed(i: int, name: str) -> Column:
        return ~empty(i) & F.col(f"r.{name}").isNull()

    reason = (
        F.when(F.col("fields") != len(SESSIONS.columns), "field_count")
        .when(empty(0) | F.col("r.website_session_id").isNull(), "null_key")
        .when(unparsed(1, "created_at") | unparsed(2, "user_id") | unparsed(3, "is_repeat_session"), "bad_value")
        .when(empty(1), "null_time")
        .when(F.to_date("r.created_at") != F.col("file_date"), "off_day")
    )
    return typed.select(
        "file_path",
        "line_no",
        F.when(reason.isNull(), "clean").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
        "line",
        *[F.col(f"r.`{c}`").alias(c) for c in SESSIONS.columns],
        "file_date",
    )


def judged_lines(raw_lines: DataFrame, feed: Feed) -> DataFrame:
    """Each data line of a feed as a typed row, with the ``reason`` for which it can't be loaded, if any.

    Sessions are judged as :func:`quarantine_sessions` does, orders by ``null_key``, ``null_time``
    and ``off_day``, products by ``null_key``.
    """
    if feed is SESSIONS:
        return quarantine_sessions(raw_lines).drop("status", "line")
    key, time = F.col(feed.key[0]), F.col(feed.time_column)
    reason = F.when(key.isNull(), "null_key")
    if feed.partition_column:
        reason = reason.when(time.isNull(), "null_time").when(F.to_date(time) != F.col("file_date"), "off_day")
    return parse_lines(raw_lines, feed).withColumn("reason", reason)
