"""Market basket analysis. A basket is the set of products in one completed order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.itemsets import frequent_itemsets, top_frequent_pairs
from storemart.operators.joins import lookup_join
from storemart.operators.ranking import top_n_per_group
from storemart.schemas import COMPLETED
from storemart.session import materialized


def get_basket_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of `basket` (completed order id) and `item` (product id)."""
    completed_order_ids = (
        orders.filter(F.col("status") == COMPLETED).select("order_id").distinct()
    )
    completed_items = lookup_join(
        items.dropna(subset=["product_id"]),
        completed_order_ids,
        "order_id",
        "left_semi",
    )
    return materialized(
        completed_items.select("order_id", "product_id")
        .toDF("basket", "item")
        .distinct()
    )


def get_top_co_purchases(
    basket_items: DataFrame, top_n: int = 5, min_support: int = 2
) -> DataFrame:
    """Return each product's most frequent co-purchases, with confidence and lift.

    Confidence is the fraction of the product's baskets that contain the co-purchased product.
    Lift is the confidence divided by the fraction of all baskets that contain it.
    """
    frequent_pairs = top_frequent_pairs(basket_items, min_support, top_n)
    total_baskets = basket_items.select("basket").distinct().count()
    directed_pairs = frequent_pairs.sets.select(
        F.explode(F.array("items", F.reverse("items"))).alias("pair"), "baskets"
    ).select(
        F.col("pair")[0].alias("product_id"),
        F.col("pair")[1].alias("companion_id"),
        F.col("baskets").alias("together"),
    )
    top_pairs = top_n_per_group(
        directed_pairs,
        ["product_id"],
        [F.desc("together"), F.col("companion_id")],
        top_n,
    )
    top_pairs = top_pairs.join(
        frequent_pairs.singles.toDF("product_id", "product_baskets"), "product_id"
    )
    companion_support = frequent_pairs.singles.toDF("companion_id", "companion_baskets")
    top_pairs = lookup_join(top_pairs, companion_support, "companion_id")
    confidence = F.col("together") / F.col("product_baskets")
    return top_pairs.select(
        "product_id",
        "companion_id",
        "together",
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("companion_baskets")).alias("lift"),
        "sort_order",
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int = 10, max_size: int = 4
) -> DataFrame:
    """Return itemsets of two to `max_size` products found in at least `min_support` baskets."""
    return frequent_itemsets(basket_items, min_support, max_size).sets.select(
        *(F.get("items", i).alias(f"product_{i + 1}") for i in range(max_size)),
        F.size("items").alias("set_size"),
        "baskets",
    )
