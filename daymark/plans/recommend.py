"""Products to recommend to each buyer, from what all buyers have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daymark.functions.columns import date_lit
from daymark.operators.dedupe import latest_orders
from daymark.plans.catalogue import products_bought_together

#: Common buyers that a pair of products gets on top of both the found and the expected ones, so that few orders say little.
DOUBT = 20.0
#: Products that each product can bring into a buyer's choice.
NEIGHBOURS = 100


def with_taste(bought: DataFrame) -> DataFrame:
    """Each buyer's number of products, ``owned``, and ``taste``, which buyers of the same single product share.

    Most buyers have one product. What goes with it is then worked out once, not for each of them.
    """
    single = (F.col("owned") == 1) & F.col("only").isNotNull()
    return bought.groupBy("user_id").agg(F.count("*").alias("owned"), F.min("product_Id").alias("only")).select(
        "user_id", "owned",
        F.when(single, 2 * F.col("only").cast("bigint") + 1).otherwise(2 * F.col("user_id").cast("bigint")).alias("taste"))


def recommend_products(order_feed: DataFrame, before="2024-09-01", count: int = 10) -> DataFrame:
    """``count`` products for each buyer that others ordered before a day and the buyer did not, best first.

    A product's score is the number of its buyers, raised or lowered by how much more often
    than by chance it was bought by buyers of the same products. A buyer chooses among the
    best-selling products and those that go best with the buyer's own; with fewer than
    ``count`` products left, all of them are given. Orders from the day on are not used.
    """
    orders = latest_orders(order_feed).where((F.col("created_at") < date_lit(before)) & F.col("user_id").isNotNull())
    bought = orders.select("user_id", "product_Id").distinct()
    popular = bought.groupBy("product_Id").agg(F.count("*").alias("buyers"))
    shoppers = with_taste(bought)
    own = bought.join(shoppers, "user_id").select("taste", "owned", "product_Id").distinct()
    owned = own.select("taste", "owned").distinct()
    # One row per product: places among the best sellers.
    ranked = popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_Id")))
    enough = owned.select("taste", F.explode(F.sequence(F.lit(1), (F.col("owned") + count).cast("int"))).alias("place"))
    best_sellers = enough.join(ranked, "place").select("taste", "product_Id", F.lit(0.0).alias("more"))

    pairs = products_bought_together(orders)
    expected = F.col("buyers_both") / F.col("lift")
    more = ((F.col("buyers_both") + DOUBT) / (expected + DOUBT) - 1).alias("more")
    links = pairs.select(F.col("product_a").alias("bought"), F.col("product_b").alias("product_Id"), F.col("buyers_b").alias("buyers"), more).unionAll(
        pairs.select(F.col("product_b"), F.col("product_a"), F.col("buyers_a"), more))
    closest = Window.partitionBy("bought").orderBy(F.desc(F.col("buyers") * (1 + F.col("more"))), "product_Id")
    links = links.withColumn("nearness", F.row_number().over(closest)).where(F.col("nearness") <= NEIGHBOURS)
    related = own.withColumnRenamed("product_Id", "bought").join(links, "bought").select("taste", "product_Id", "more")

    chosen = best_sellers.unionByName(related).groupBy("taste", "product_Id").agg(F.sum("more").alias("more"))
    scored = (
        chosen.join(own, ["taste", "product_Id"], "left_anti").join(popular, "product_Id").join(owned, "taste")
        .withColumn("score", F.col("buyers") * (1 + F.col("more") / F.col("owned")))
    )
    best = Window.partitionBy("taste").orderBy(F.desc("score"), "product_Id")
    choice = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return shoppers.join(choice.select("taste", "rank", "product_Id"), "taste").select("user_id", "rank", "product_Id")
