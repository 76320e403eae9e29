"""Column helpers shared by the loaders and metrics.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and let Catalyst push day predicates down to the Parquet scan as ranges.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(day) -> dt.date:
    """A date from a date, datetime or ISO text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def date_lit(day) -> Column:
    """A DATE literal."""
    return F.lit(as_date(day).isoformat()).cast("date")


def ntz_lit(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the given columns in the given order."""
    return df.select(*names)


def partition_column_last(df: DataFrame, partition_columns: str | Sequence[str]) -> DataFrame:
    """Move partition columns to the end; the others keep their order."""
    parts = [partition_columns] if isinstance(partition_columns, str) else list(partition_columns)
    others = [c for c in df.columns if c not in parts]
    return df.select(*others, *parts)


def ingestion_time(clock: dt.datetime | None = None) -> Column:
    """Load time as a zone-free timestamp: the given clock, else the query's start time."""
    return ntz_lit(clock) if clock is not None else F.localtimestamp()


def stamp_ingestion_time(df: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """Add or replace ``ingestion_date`` with the load time."""
    return df.withColumn("ingestion_date", ingestion_time(clock))


def stamp_file_date(df: DataFrame, day) -> DataFrame:
    """Add the delivering batch's date as a constant column."""
    return df.withColumn("file_date", date_lit(day))


def year_month(col: str | Column) -> Column:
    """yyyyMM as an integer, e.g. 2012-03-19 -> 201203; NULL for a NULL time."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")


def derive_year_month(df: DataFrame, time_column: str = "created_at") -> DataFrame:
    """Add ``year_month`` (yyyyMM) from a time column."""
    return df.withColumn("year_month", year_month(time_column))


def month_of(day) -> int:
    """The yyyyMM integer of a day."""
    d = as_date(day)
    return d.year * 100 + d.month


def on_day(col: str, day) -> Column:
    """True when the timestamp falls on ``day``; written as a range so Parquet can skip row groups."""
    d = as_date(day)
    start = ntz_lit(dt.datetime(d.year, d.month, d.day))
    nxt = d + dt.timedelta(days=1)
    end = ntz_lit(dt.datetime(nxt.year, nxt.month, nxt.day))
    return (F.col(col) >= start) & (F.col(col) < end)


def on_any_day(col: str, days: Iterable) -> Column:
    """True when the timestamp's date is one of ``days``."""
    ds = sorted({as_date(d) for d in days})
    if not ds:
        return F.lit(False)
    if len(ds) <= 4:
        cond = on_day(col, ds[0])
        for d in ds[1:]:
            cond = cond | on_day(col, d)
        return cond
    return F.to_date(F.col(col)).isin([date_lit(d) for d in ds])


def filter_event_day(df: DataFrame, col: str, day) -> DataFrame:
    """Rows whose timestamp falls on the given date."""
    return df.where(on_day(col, day))


def days_between(start, end) -> list[dt.date]:
    """Every day from ``start`` to ``end``, both included."""
    a, b = as_date(start), as_date(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def null_safe_in(col: str, values: Iterable) -> Column:
    """Membership test that also matches NULL when NULL is among the values."""
    vals = list(values)
    non_null = [v for v in vals if v is not None]
    cond = F.col(col).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in vals):
        cond = cond | F.col(col).isNull()
    return cond
