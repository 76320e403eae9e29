"""Feed definitions: what each landing feed looks like and where it is loaded.

A feed is a daily file delivered into ``<landing root>/<folder>/<yyyy-mm-dd>/<file name>``.
Its declared schema is applied on read, so unparsable cells become NULL instead of
failing the job. The loaders in :mod:`daymark.plans.loaders` are generic over feeds:
facts (sessions, orders) replace whole days of a month-partitioned table, the
dimension (products) is upserted by key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Feed:
    """One landing feed and the table it is loaded into."""

    folder: str
    file_name: str
    schema: StructType
    key: tuple[str, ...]
    time_column: str
    table: str
    job_name: str
    label: str
    partition_column: str | None = None
    extra_columns: StructType = field(default_factory=StructType)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def landing_path(self, root: str, day) -> str:
        return f"{root.rstrip('/')}/{self.folder}/{day.isoformat()}/{self.file_name}"


SESSION_SCHEMA = StructType(
    [
        StructField("website_session_id", DoubleType()),
        StructField("created_at", TimestampNTZType()),
        StructField("user_id", IntegerType()),
        StructField("is_repeat_session", IntegerType()),
        StructField("utm_source", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("utm_content", StringType()),
        StructField("device_type", StringType()),
        StructField("http_referer", StringType()),
    ]
)

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("created_at", TimestampNTZType()),
        StructField("website_session_id", DoubleType()),
        StructField("user_id", IntegerType()),
        StructField("product_Id", IntegerType()),
        StructField("amount", DecimalType(12, 2)),
    ]
)

PRODUCT_SCHEMA = StructType(
    [
        StructField("product_Id", IntegerType()),
        StructField("created_at", DateType()),
        StructField("product_name", StringType()),
    ]
)

# Product files gained a price column on 2024-07-01; older files lack it.
PRODUCT_PRICE = StructField("list_price", DecimalType(10, 2))
# Set where product files with and without that column are read together. A row without the
# column says nothing about the price; an empty price takes the stored one away.
HAS_PRICE = "has_price"

FACT_COLUMNS = StructType(
    [
        StructField("year_month", IntegerType()),
        StructField("file_date", DateType()),
        StructField("ingestion_date", TimestampNTZType()),
    ]
)

SESSIONS = Feed(
    folder="website_sessions",
    file_name="sessions.csv",
    schema=SESSION_SCHEMA,
    key=("website_session_id",),
    time_column="created_at",
    table="sessions_staging",
    job_name="ingest_sessions_file",
    label="sessions",
    partition_column="year_month",
    extra_columns=FACT_COLUMNS,
)

ORDERS = Feed(
    folder="orders",
    file_name="orders.csv",
    schema=ORDER_SCHEMA,
    key=("order_id",),
    time_column="created_at",
    table="orders_staging",
    job_name="ingest_orders_file",
    label="orders",
    partition_column="year_month",
    extra_columns=FACT_COLUMNS,
)

PRODUCTS = Feed(
    folder="products",
    file_name="products.csv",
    schema=PRODUCT_SCHEMA,
    key=("product_Id",),
    time_column="created_at",
    table="products",
    job_name="ingest_products_file",
    label="products",
    extra_columns=StructType([StructField("ingestion_date", TimestampNTZType())]),
)

FEEDS = {f.folder: f for f in (SESSIONS, ORDERS, PRODUCTS)}


def table_schema(feed: Feed) -> StructType:
    """Schema of the loaded table: the file's columns followed by the added ones."""
    return StructType(list(feed.schema.fields) + list(feed.extra_columns.fields))
