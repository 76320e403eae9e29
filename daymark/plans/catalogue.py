"""What products cost over time, and which ones are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.operators.dedupe import latest_orders
from daymark.plans.metrics import money, ratio

#: Products of one visitor that are paired with all the visitor's products in one task.
BASKET_PART = 200


def product_price_history(price_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """Each product's list prices, with the file dates from which and until which they held.

    Price lists are taken at their word; product files only for the time before a product's
    first price list, since they go on sending its first price. Of several prices on one
    date the greatest counts.
    """
    stated = [
        feed.where("product_Id is not null and list_price is not null")
        .select(F.col("product_Id").cast("bigint").alias("product_Id"), "list_price", "file_date")
        .groupBy("product_Id", "file_date").agg(F.max("list_price").alias("list_price"))
        for feed in (price_feed, product_feed)]
    lists, files = stated
    taken_over = lists.groupBy("product_Id").agg(F.min("file_date").alias("first_list"))
    before = files.join(taken_over, "product_Id", "left").where("first_list is null or file_date < first_list")
    in_order = Window.partitionBy("product_Id").orderBy("file_date")
    changed = (
        lists.unionByName(before.drop("first_list"))
        .withColumn("before", F.lag("list_price").over(in_order)).where("before is null or before <> list_price")
    )
    return changed.select(
        "product_Id", F.col("list_price").cast("decimal(10,2)").alias("list_price"), F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(in_order).alias("valid_to"))


def price_change_effect(price_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Per product and price: its orders, their share of all orders of those dates, and how both moved with the price.

    Orders are counted per product and date before they meet the prices.
    """
    daily = (
        latest_orders(order_feed).withColumn("day", F.to_date("created_at")).groupBy("product_Id", "day")
        .agg(F.count("*").alias("orders"), F.sum("amount").alias("revenue"))
    )
    shop = daily.groupBy("day").agg(F.sum("orders").alias("shop"))
    until = shop.select("day", F.sum("shop").over(Window.orderBy("day")).alias("until"))  # a row for each day of trade
    prices = product_price_history(price_feed, product_feed)
    under = (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    sold = (
        prices.join(daily.withColumn("product_Id", F.col("product_Id").cast("bigint")), "product_Id").where(under)
        .groupBy("product_Id", "valid_from").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    # Orders of the shop between two dates: those until the second less those until the first.
    dates = prices.select(F.col("valid_from").alias("date")).union(prices.select("valid_to")).where("date is not null").distinct()
    reached = dates.join(until, F.col("day") < F.col("date"), "left").groupBy("date").agg(F.coalesce(F.max("until"), F.lit(0)).alias("until"))
    total = shop.agg(F.coalesce(F.sum("shop"), F.lit(0)).alias("total"))
    spans = (
        prices.join(reached.select(F.col("date").alias("valid_from"), F.col("until").alias("first")), "valid_from")
        .join(reached.select(F.col("date").alias("valid_to"), F.col("until").alias("last")), "valid_to", "left").crossJoin(total)
        .withColumn("shop_orders", F.coalesce("last", "total") - F.col("first"))
    )
    rows = spans.join(sold, ["product_Id", "valid_from"], "left").select(
        "product_Id", "valid_from", "list_price", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        money("revenue").alias("revenue"), F.col("shop_orders").cast("bigint").alias("shop_orders"))
    rows = rows.withColumn("order_share", ratio("orders", "shop_orders"))
    in_order = Window.partitionBy("product_Id").orderBy("valid_from")
    return rows.select(
        "*", ratio(F.col("list_price"), F.lag("list_price").over(in_order)).alias("price_ratio"),
        ratio(F.col("order_share"), F.lag("order_share").over(in_order)).alias("share_ratio"))


def products_bought_together(order_feed: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products with common buyers, and how much more common these are than by chance.

    A visitor with more than ``basket_part`` products is dealt out: each task pairs a part of
    the products with all of them.
    """
    bought = latest_orders(order_feed).where("user_id is not null").select("user_id", "product_Id").distinct()
    buyers = bought.groupBy("product_Id").agg(F.count("*").alias("buyers"))
    everyone = bought.agg(F.count_distinct("user_id").alias("everyone"))
    parts = bought.groupBy("user_id").agg(F.ceil(F.count("*") / basket_part).cast("int").alias("parts"))
    baskets = bought.join(parts, "user_id")
    one = baskets.select("user_id", F.pmod(F.hash("product_Id"), "parts").alias("part"), F.col("product_Id").alias("product_a"))
    other = baskets.select("user_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_Id").alias("product_b"))
    pairs = one.join(other, ["user_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("buyers_both"))
    return (
        pairs.join(buyers.select(F.col("product_Id").alias("product_a"), F.col("buyers").alias("buyers_a")), "product_a")
        .join(buyers.select(F.col("product_Id").alias("product_b"), F.col("buyers").alias("buyers_b")), "product_b")
        .crossJoin(everyone)
        .select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", (
            F.col("buyers_both").cast("double") * F.col("everyone") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("lift"))
    )
