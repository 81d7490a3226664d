"""Predict a product's category from the words in its name.

The classifier is naive Bayes, stored as a count table with one row per word and one column per
category. Predictions are leave-one-out: a product's own label is subtracted from all counts before
it is scored, so accuracy can be measured against the known categories without label leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.operators.joins import lookup_join
from storemart.schemas import CATEGORIES
from storemart.session import materialized

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Smoothing strength: the total pseudo-count added per word, distributed by the category priors.
_PRIOR_WEIGHT = 4.0


def predict_categories(products: DataFrame) -> DataFrame:
    """Return each product's known category, if valid, and the category predicted from its name."""
    valid_category = F.when(F.col("category").isin(*CATEGORIES), F.col("category"))
    labels = materialized(
        products.groupBy("product_id").agg(
            F.min(valid_category).alias("known_category")
        )
    )
    token = F.explode(F.split(F.lower("product_name"), _WORD_SEPARATOR_PATTERN)).alias(
        "word"
    )
    product_tokens = (
        products.select("product_id", token).filter(F.col("word") != "").distinct()
    )
    labelled_tokens = materialized(product_tokens.join(labels, "product_id"))

    counts = [
        F.zeroifnull(F.sum(_self_count(category))).alias(category)
        for category in CATEGORIES
    ]
    totals = labels.agg(*counts).first().asDict()
    priors = {category: _prior(category, totals) for category in CATEGORIES}
    log_lifts = (
        lookup_join(
            labelled_tokens,
            labelled_tokens.groupBy("word").agg(*counts),
            "word",
            "inner",
        )
        .groupBy("product_id")
        .agg(
            *(
                F.sum(_log_lift(name, prior)).alias(name)
                for name, prior in priors.items()
            )
        )
    )
    # Round so that tie-breaking does not depend on floating-point summation order.
    scores = {
        name: F.round(F.log(prior) + F.zeroifnull(name), 9)
        for name, prior in priors.items()
    }
    scored = labels.join(log_lifts, "product_id", "left").withColumns(scores)

    max_score = F.greatest(*CATEGORIES)
    prediction = F.coalesce(
        *(F.when(F.col(category) == max_score, category) for category in CATEGORIES)
    )
    confidence = 1 / sum(F.exp(F.col(category) - max_score) for category in CATEGORIES)
    return scored.select(
        *labels.columns,
        prediction.alias("predicted_category"),
        confidence.alias("confidence")
    )


def _self_count(*categories: str) -> Column:
    """Return the product's own contribution (1 or 0) to the counts for `categories`."""
    return F.when(F.col("known_category").isin(*categories), 1).otherwise(0)


def _prior(category: str, totals: dict[str, int]) -> Column:
    """Return the category's smoothed prior, estimated from all other labelled products."""
    other_count = sum(totals.values()) - _self_count(*CATEGORIES)
    return (totals[category] - _self_count(category) + 1) / (
        other_count + len(CATEGORIES)
    )


def _log_lift(category: str, prior: Column) -> Column:
    """Return log(P(category | word) / prior), estimated from the other products with the word."""
    other_count = sum(map(F.col, CATEGORIES)) - _self_count(*CATEGORIES)
    posterior = (F.col(category) - _self_count(category) + _PRIOR_WEIGHT * prior) / (
        other_count + _PRIOR_WEIGHT
    )
    return F.log(posterior / prior)
