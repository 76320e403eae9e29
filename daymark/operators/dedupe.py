"""Keeping one row per key.

Every variant is ``row_number() == 1`` over a window partitioned by the key, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so each key's rows meet in one task but only the best row per task and
key crosses the network. Keys here (session, order and product ids) are spread
evenly; no visitor-level key is used for deduplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] | None = None,
) -> DataFrame:
    """One row per key: the first under ``order``, or any row when no order is given."""
    if not order:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*_order_columns(order))
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")



# Latest delivered version first: newest file, newest time, then the smallest values,
# NULL lowest throughout (so NULL wins an ascending tie-break and loses a descending one).
def session_latest_order() -> tuple[Column, ...]:
    return (
    F.col("file_date").desc_nulls_last(),
    F.col("created_at").desc_nulls_last(),
    F.col("utm_source").asc_nulls_first(),
    F.col("utm_campaign").asc_nulls_first(),
    F.col("utm_content").asc_nulls_first(),
    F.col("device_type").asc_nulls_first(),
    F.col("http_referer").asc_nulls_first(),
    F.col("user_id").asc_nulls_first(),
    F.col("is_repeat_session").asc_nulls_first(),
    )


def session_in_file_order() -> tuple[Column, ...]:
    """Within one file: the version a first delivery keeps (latest time, then smallest values)."""
    return session_latest_order()[1:]


def order_latest_order() -> tuple[Column, ...]:
    return (
    F.col("file_date").desc_nulls_last(),
    F.col("created_at").desc_nulls_last(),
    F.col("website_session_id").asc_nulls_first(),
    F.col("user_id").asc_nulls_first(),
    F.col("product_Id").asc_nulls_first(),
    F.col("amount").asc_nulls_first(),
    )


def product_in_file_order(with_price: bool = False) -> tuple[Column, ...]:
    """Within one product file: latest creation date, then the greatest name by code point.

    Rows equal on both are told apart by the greatest price, so the choice is repeatable.
    """
    order = (F.col("created_at").desc_nulls_last(), F.col("product_name").desc_nulls_last())
    return order + ((F.col("list_price").desc_nulls_last(),) if with_price else ())


#: Marks rows of a maintained table as the latest versions, so that they are not compared again.
IS_LATEST = "is_latest"


def latest_sessions(session_feed: DataFrame) -> DataFrame:
    """One row per session id, the most recently delivered version.

    A feed with the column ``is_latest`` has been reduced before; only its marked rows are read.
    """
    if IS_LATEST in session_feed.columns:
        return session_feed.where(F.col(IS_LATEST)).drop(IS_LATEST)
    return dedupe_by_key(
        session_feed.where(F.col("website_session_id").isNotNull()),
        ["website_session_id"],
        session_latest_order(),
    )


def latest_orders(order_feed: DataFrame) -> DataFrame:
    """One row per order id, the most recently delivered version."""
    return dedupe_by_key(
        order_feed.where(F.col("order_id").isNotNull()), ["order_id"], order_latest_order()
    )


def product_survivors(products: DataFrame, per_file: bool = False) -> DataFrame:
    """One product row per key: the file's best row, or the newest file's best row.

    With ``per_file`` the result keeps one row per key and ``file_date``; otherwise one
    row per key, which is what applying the files in date order leaves behind.
    """
    keyed = products.where(F.col("product_Id").isNotNull())
    in_file = product_in_file_order("list_price" in products.columns)
    if per_file:
        return dedupe_by_key(keyed, ["product_Id", "file_date"], in_file)
    order = (F.col("file_date").desc_nulls_last(), *in_file)
    return dedupe_by_key(keyed, ["product_Id"], order)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included, kept as a DataFrame."""
    return df.select(column).distinct()
