"""Products and sales: what is seen together, what is left in carts, what is bought, and where users start."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATED = 10
SESSION_BLOCK = 200  # products of a session that one side of a block of pairs holds


def _top_category() -> Column:
    return F.substring_index("category_code", ".", 1)


def related_products(events: DataFrame, count: int = RELATED) -> DataFrame:
    """For each product, the ``count`` products that most sessions hold together with it.

    A product counts once in a session. Ties go to the smaller product id. Long sessions are dealt out in
    blocks of products, so that their pairs spread over tasks; none are cut. Each pair is counted once and
    then read in both directions.
    """
    seen = events.where("user_session IS NOT NULL AND product_id IS NOT NULL").select("user_session", "product_id").distinct()
    blocks = seen.groupBy("user_session").agg(F.ceil(F.count("*") / SESSION_BLOCK).cast("int").alias("blocks"), F.count("*").alias("products"))
    seen = seen.join(blocks.where("products > 1").drop("products"), "user_session")
    left = seen.select("user_session", F.col("product_id").alias("a"), F.pmod(F.hash("product_id"), F.col("blocks")).alias("block"))
    right = seen.select("user_session", F.col("product_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = left.join(right, ["user_session", "block"]).where("a < b").groupBy("a", "b").agg(F.count("*").alias("sessions"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")), F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id")))
    ways = pairs.select(F.explode(both).alias("of"), "sessions").select("of.*", "sessions")
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_product_id")
    ranked = ways.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("product_id", "related_product_id", "rank", "sessions")


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products whose latest cart event of a user put them into the cart, with its time and price."""
    steps = events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase") & F.col("product_id").isNotNull())
    last = steps.groupBy("user_id", "product_id").agg(F.max(F.struct("event_time", "event_type", "price")).alias("last"))
    return last.where("last.event_type = 'cart'").select("user_id", "product_id", F.col("last.event_time").alias("carted_at"), "last.price")


def sales_report(events: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and revenue per date and top-level category, per date, per category and in total.

    The purchases are read once and reduced to one row per date, category and buyer before they are
    copied to the four levels, so that each level counts its own buyers.
    """
    bought = events.where("event_type = 'purchase'").groupBy(F.to_date("event_time").alias("event_date"), _top_category().alias("top_category"), "user_id")
    bought = bought.agg(F.count("*").alias("purchases"), F.sum(F.coalesce("price", F.lit(0.0))).alias("revenue"))
    levels = [("date_category", True, True), ("date", True, False), ("category", False, True), ("total", False, False)]

    def level(name: str, by_date: bool, by_category: bool) -> Column:
        event_date = F.col("event_date") if by_date else F.lit(None).cast("date")
        category = F.col("top_category") if by_category else F.lit(None).cast("string")
        return F.struct(F.lit(name).alias("level"), event_date.alias("event_date"), category.alias("top_category"))

    copies = bought.select(F.explode(F.array(*(level(*own) for own in levels))).alias("of"), "user_id", "purchases", "revenue").select("of.*", "user_id", "purchases", "revenue")
    keys = ["level", "event_date", "top_category"]
    buyers = copies.groupBy(*keys, "user_id").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    return buyers.groupBy(*keys).agg(F.sum("purchases").alias("purchases"), F.count("user_id").alias("buyers"), F.sum("revenue").alias("revenue"))


def user_first_touch_category(events: DataFrame) -> DataFrame:
    """Top-level category of each user's first event, with their later purchases per top-level category.

    A user without later purchases has one row with a null category and 0. Events are first reduced to one
    row per user and category, so a heavy user never holds more rows than there are categories.
    """
    is_purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    own = events.groupBy("user_id", _top_category().alias("category")).agg(
        F.min(F.struct("event_time", is_purchase.alias("bought"))).alias("start"), F.count_if(is_purchase).alias("purchases")
    )
    user = Window.partitionBy("user_id")
    first = F.min(F.struct("start", "category")).over(user).alias("first")
    own = own.select("*", first).withColumn("is_first", F.col("category").eqNullSafe(F.col("first.category")))
    later = F.col("purchases") - (F.col("is_first") & F.col("first.start.bought")).cast("int")
    own = own.withColumn("later", later).withColumn("all_later", F.sum("later").over(user))
    kept = own.where((F.col("later") > 0) | ((F.col("all_later") == 0) & F.col("is_first")))
    category = F.when(F.col("later") > 0, F.col("category"))
    return kept.select("user_id", F.col("first.category").alias("first_category"), category.alias("purchase_category"), F.col("later").alias("purchases"))
