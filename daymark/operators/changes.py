"""Deletes as predicates over rows.

The table writer turns these into partition overwrites; here only the row logic
lives, so it can be tested on plain DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_unless(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Remove rows where the predicate is true; rows where it is false or NULL stay."""
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(pred, F.lit(False)))
