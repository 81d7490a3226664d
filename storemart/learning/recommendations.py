"""Product recommendations based on subcategory affinity and product popularity.

Customers tend to buy again from the same subcategories (the `shelf` column). A product's score is
the probability that the customer's next purchase is in its subcategory, times the product's share
of that subcategory:

    (customer's subcategory purchases x subcategory share + PRIOR x global share)
        / (customer's purchases + PRIOR)

The score decreases with popularity rank, both per subcategory and globally. If a customer has
purchased n products from a ranked list, their top `count` new ones are among its first n + `count`.
Scoring only those candidates gives exact results without a customer-product cross join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storemart.operators.joins import lookup_join, union_all
from storemart.operators.ranking import top_n_per_group, with_running_totals
from storemart.session import materialized

# Strength of the global popularity prior, as a pseudo-count of purchases per customer.
PRIOR = 5.0

# Staged subcategories are trimmed, so none can collide with this padded key.
_GLOBAL_LIST_KEY = " whole shop "
_STRIDE = 1024


def get_purchases_until(order_items: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct customer-product pairs from revenue-recognized items up to `cutoff`."""
    is_eligible = F.col("is_revenue_recognized") & (
        F.col("order_date") <= F.lit(cutoff)
    )
    return (
        order_items.filter(is_eligible)
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )


def recommend(purchases: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return each customer's top `count` products among those purchased only by other customers."""
    subcategories = products.groupBy("product_id").agg(
        F.coalesce(F.min("subcategory"), F.lit("")).alias("shelf")
    )
    purchased = materialized(
        lookup_join(purchases, subcategories, "product_id", "inner")
    )
    listed = purchased.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_LIST_KEY)))
    )
    ranking = _rank_by_popularity(listed)

    candidates = lookup_join(
        _positions(listed, ranking, count), ranking.drop("shelf"), "position"
    )
    scored = candidates.withColumn("score", _score("buyers"))
    pruned = scored.filter("score >= floor").select(
        "customer_id", "product_id", "score"
    )
    # Purchases are unioned in with a null score, which marks those products for exclusion.
    unpurchased = (
        union_all([pruned, purchased.drop("shelf")])
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    top_products = top_n_per_group(
        unpurchased, ["customer_id"], [F.desc("score"), F.col("product_id")], count
    )
    return top_products.select("customer_id", "sort_order", "product_id", "score")


def _score(buyers_column: str) -> Column:
    """Score a product on one of a customer's candidate lists from its buyer count."""
    subcategory_purchases = F.when(
        F.col("shelf") != _GLOBAL_LIST_KEY, F.col("purchases")
    ).otherwise(0)
    weight = subcategory_purchases / F.col("shelf_buyers") + PRIOR / F.col(
        "shop_buyers"
    )
    return F.col(buyers_column) * weight / (F.col("all_purchases") + PRIOR)


def _rank_by_popularity(listed: DataFrame) -> DataFrame:
    """Rank each list's products by descending buyer count, numbering `position` across lists."""
    popularity = listed.groupBy("shelf", "product_id").agg(F.count("*").alias("buyers"))
    sort_keys = [F.col("shelf"), F.desc("buyers"), F.col("product_id")]
    ranked = with_running_totals(popularity, sort_keys, position=F.lit(1))
    return materialized(ranked.select("position", *popularity.columns))


def _positions(listed: DataFrame, ranking: DataFrame, count: int) -> DataFrame:
    """Return the candidate positions in `ranking` to score for each customer.

    If a list is long enough, its candidate range contains at least `count` unpurchased products.
    The highest score at the end of such a range is a lower bound (`floor`) for any recommendation.
    """
    (global_buyers,) = (
        ranking.filter(F.col("shelf") == _GLOBAL_LIST_KEY).agg(F.sum("buyers")).first()
    )
    list_stats = ranking.groupBy("shelf").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        F.max("buyers").alias("top_buyers"),
        F.sum("buyers").alias("shelf_buyers"),
        F.lit(global_buyers).alias("shop_buyers"),
    )
    purchase_counts = listed.groupBy("customer_id", "shelf").agg(
        F.count("*").alias("purchases")
    )
    max_position = F.col("top") + F.col("purchases") + count - 1
    ranges = lookup_join(purchase_counts, list_stats, "shelf", "inner").withColumn(
        "position", max_position
    )
    customer_window = Window.partitionBy("customer_id")
    range_end = F.least(max_position, F.col("bottom"))
    # Split ranges into strides across tasks, to avoid skew from customers who bought most products.
    stride_end = F.least(F.col("stride") + _STRIDE - 1, range_end)
    return (
        lookup_join(ranges, ranking.drop("product_id"), ["shelf", "position"])
        .withColumn("all_purchases", F.max("purchases").over(customer_window))
        .withColumn(
            "floor", F.zeroifnull(F.max(_score("buyers")).over(customer_window))
        )
        .filter(_score("top_buyers") >= F.col("floor"))
        .drop("buyers")
        .withColumn("stride", F.explode(F.sequence("top", range_end, F.lit(_STRIDE))))
        .repartition("customer_id", "stride")
        .withColumn("position", F.explode(F.sequence("stride", stride_end)))
    )
