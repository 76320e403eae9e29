"""Expressions over traffic tags and referrers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def referer_host(col: str = "http_referer") -> Column:
    """Host of a referring URL, lower-cased.

    The part after the first ``://`` up to the first ``/``, ``?``, ``#`` or ``:``. NULL when
    the referrer is NULL, blank, the text ``NULL`` in any case, or has no ``://``.
    """
    raw = F.col(col)
    lowered = F.lower(raw)
    rest = F.substring(lowered, F.instr(lowered, "://") + 3, 1 << 30)
    host = F.regexp_extract(rest, r"^([^/?#:]*)", 1)
    missing = (
        raw.isNull()
        | (F.trim(raw) == "")
        | (F.upper(F.trim(raw)) == "NULL")
        | (F.instr(raw, "://") == 0)
    )
    return F.when(missing, F.lit(None).cast("string")).otherwise(host)


def is_untagged(col: str = "utm_source") -> Column:
    """A source tag that is NULL, empty or blanks only, or the text NULL in any case."""
    c = F.col(col)
    return c.isNull() | (F.trim(c) == "") | (F.upper(F.trim(c)) == "NULL")
