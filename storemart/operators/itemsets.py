"""Frequent itemset mining with exact support counts.

Candidates are extended one item at a time, and only if they can still be frequent: within a basket,
two frequent itemsets with the same prefix are joined (the equivalence classes of Zaki's Eclat).

Prefix filtering limits candidate explosion in large baskets. Each item is marked passive in its
largest baskets and active in the rest, and a basket only generates candidates that contain an
active item. No frequent itemset is missed: in its smallest basket, each of its items also occurs in
`min_support` - 1 larger ones. Support stays exact: a basket that contains an itemset but did not
generate it appears in the short passive list of every item in that itemset. All basket sizes use
the same code path, and pair generation is partitioned into blocks of active items.

During candidate generation, each passive list is encoded as a 64-bit `signature` bitmask with one
bit per basket, plus a `hidden` count of hash collisions. The bitwise AND of the signatures and the
collision count give an upper bound on passive support, so the full lists are joined only for
candidates that can still be frequent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import lookup_join, union_all
from storemart.operators.ranking import top_n_per_group
from storemart.session import materialized

BLOCK_ITEMS = 32

# Number of an item's largest baskets that `top_frequent_pairs` checks for ties. Results are exact
# for any value; a higher one prunes more pairs when many large baskets contain the same items.
_TIE_DEPTH = 16


@dataclass(frozen=True)
class Itemsets:
    """Frequent items and itemsets with their support counts.

    `singles` has columns `item` and `baskets`; `sets` has `items` (two or more) and `baskets`.
    """

    singles: DataFrame
    sets: DataFrame


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    block_items: int = BLOCK_ITEMS,
) -> Itemsets:
    """Find items and itemsets of up to `max_size` items in at least `min_support` baskets.

    `basket_items` must contain distinct (`basket`, `item`) pairs. It is scanned several times.
    """
    singles = _frequent_items(basket_items, min_support, min_support)
    profiles = singles.withColumn("passive", F.slice("largest", 1, min_support - 1))
    candidates = _generate_candidate_pairs(basket_items, profiles, block_items)
    levels = []
    for _ in range(2, max_size):
        levels.append(materialized(_count_support(candidates, profiles, min_support)))
        frequent = levels[-1].select("items")
        pruned = materialized(
            lookup_join(candidates, frequent, "items", "left_semi").drop("items")
        )
        candidates = _join_itemsets(pruned, pruned, "prefix")
    levels.append(_count_support(candidates, profiles, min_support))
    return Itemsets(singles.drop("largest"), union_all(levels))


def top_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    count: int,
    block_items: int = BLOCK_ITEMS,
) -> Itemsets:
    """Return a superset of each item's top `count` frequent pairs, breaking ties by smallest item.

    Just two large baskets can make nearly all pairs frequent. However, items that share the same
    largest baskets have tied pair counts over those baskets, so only the `count` + 1 smallest can
    rank at the top. The others stay passive until a basket breaks the tie.
    """
    depth = min_support - 1 + _TIE_DEPTH
    singles = _frequent_items(basket_items, min_support, depth)
    prefix_length = F.explode(F.sequence(F.lit(min_support), F.size("largest")))
    prefixes = singles.withColumn("reached", prefix_length).select(
        "item", "reached", F.slice("largest", 1, F.col("reached")).alias("path")
    )
    top_items = top_n_per_group(prefixes, ["path"], [F.col("item")], count + 1)
    tie_depths = top_items.groupBy("item").agg((F.min("reached") - 1).alias("tied"))
    passive = F.slice("largest", 1, F.coalesce("tied", F.lit(depth)))
    profiles = materialized(
        singles.join(tie_depths, "item", "left").withColumn("passive", passive)
    )
    candidates = _generate_candidate_pairs(basket_items, profiles, block_items)
    return Itemsets(
        singles.drop("largest"), _count_support(candidates, profiles, min_support)
    )


def _frequent_items(basket_items: DataFrame, min_support: int, depth: int) -> DataFrame:
    """Return frequent items with support (`baskets`) and top `depth` baskets by size (`largest`)."""
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = lookup_join(basket_items, basket_sizes, "basket", "inner")
    top = top_n_per_group(
        with_sizes, ["item"], [F.desc("size"), F.col("basket")], depth
    )
    sorted_ids = F.sort_array(F.collect_list(F.struct("sort_order", "basket")))[
        "basket"
    ]
    support_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    frequent = support_counts.filter(F.col("baskets") >= min_support)
    return materialized(
        frequent.join(top.groupBy("item").agg(sorted_ids.alias("largest")), "item")
    )


def _generate_candidate_pairs(
    basket_items: DataFrame, profiles: DataFrame, block_items: int
) -> DataFrame:
    """Generate each basket's pairs of frequent items in which at least one item is active.

    Active items sort first, so every itemset extended from a pair starts with one. Items then sort
    by ascending support, so very common items come last and do not cause join fan-out.
    """
    bits = "transform(passive, basket -> shiftleft(1L, pmod(hash(basket), 64)))"
    signature = F.expr(f"aggregate({bits}, 0L, (taken, bit) -> taken | bit)")
    collision_count = F.size("passive") - F.bit_count("signature")
    signatures = profiles.withColumn("signature", signature).withColumn(
        "hidden", collision_count
    )
    is_passive = F.array_contains("passive", F.col("basket"))
    singletons = materialized(
        lookup_join(basket_items, signatures, "item", "inner").select(
            "basket",
            F.slice(F.array("item"), 1, 0).alias("prefix"),
            F.struct(is_passive.alias("is_passive"), "baskets", "item").alias("last"),
            "signature",
            "hidden",
        )
    )
    is_active = ~F.col("last.is_passive")
    num_blocks = F.ceil(F.count("*") / block_items).alias("blocks")
    large_baskets = materialized(
        singletons.filter(is_active)
        .groupBy("basket")
        .agg(num_blocks)
        .filter("blocks > 1")
    )
    with_blocks = lookup_join(singletons, large_baskets, "basket").fillna(1, ["blocks"])
    left = with_blocks.filter(is_active).withColumn(
        "block", F.pmod(F.hash("last.item"), "blocks")
    )
    right = with_blocks.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return _join_itemsets(left, right, "block")


def _join_itemsets(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Merge itemsets that match on basket and `join_key` and differ only in their `last` item."""
    added_cols = (
        F.col(name).alias(f"added_{name}") for name in ("signature", "hidden")
    )
    extensions = right.select(
        "basket", join_key, F.col("last").alias("added"), *added_cols
    )
    prefix = F.array_append("prefix", F.col("last.item"))
    return (
        left.join(extensions, ["basket", join_key])
        .filter(F.col("last") < F.col("added"))
        .select(
            "basket",
            prefix.alias("prefix"),
            F.col("added").alias("last"),
            F.col("signature").bitwiseAND(F.col("added_signature")).alias("signature"),
            F.least("hidden", "added_hidden").alias("hidden"),
            F.sort_array(F.array_append(prefix, F.col("added.item"))).alias("items"),
        )
    )


def _count_support(
    candidates: DataFrame, profiles: DataFrame, min_support: int
) -> DataFrame:
    """Count support across active and passive baskets, and return the frequent itemsets."""
    max_passive = F.max(F.bit_count("signature") + F.col("hidden")).alias(
        "most_passive"
    )
    counts = candidates.groupBy("items").agg(F.count("*").alias("active"), max_passive)
    viable_candidates = counts.filter(
        F.col("active") + F.col("most_passive") >= min_support
    )
    exploded = viable_candidates.select(
        "items", "active", F.explode("items").alias("item")
    )
    passive_lists = F.collect_list("passive")
    passive_support = F.size(
        F.aggregate(passive_lists, F.get(passive_lists, 0), F.array_intersect)
    )
    return (
        lookup_join(exploded, profiles.select("item", "passive"), "item", "inner")
        .groupBy("items")
        .agg((F.max("active") + passive_support).alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
