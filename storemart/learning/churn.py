"""Predict the probability that an active customer places no orders in the next year."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemart.session import materialized

HORIZON = timedelta(365)


def predict_churn(orders: DataFrame, cutoff: date) -> DataFrame:
    """Return churn `risk` and actual outcome for customers who ordered in the year up to `cutoff`.

    A logistic regression is trained on the snapshot from one year earlier, whose labels were known
    at the cutoff. Orders after the cutoff only determine `churned`, the label for evaluation.
    """
    customers = materialized(
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            _customer_activity(cutoff - HORIZON).alias("past"),
            _customer_activity(cutoff).alias("present"),
        )
    )
    historical_df, current_df = (
        _build_features(customers, snapshot_column)
        for snapshot_column in ("past", "present")
    )

    label_counts = dict(historical_df.groupBy("churned").count().collect())
    if len(label_counts) == 2:
        training_df = historical_df.withColumn("label", F.col("churned").cast("double"))
        scored = (
            LogisticRegression(regParam=0.001, tol=1e-4)
            .fit(training_df)
            .transform(current_df)
        )
        risk = vector_to_array("probability")[1]
    else:
        # Training requires both classes, so fall back to the smoothed base rate.
        scored = current_df
        risk = F.lit((label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2))
    return scored.select(
        "customer_id", "days_since_last_order", "churned", risk.alias("risk")
    )


def _customer_activity(as_of: date) -> Column:
    """Aggregate a customer's orders in the year up to `as_of`, with the next year's churn label."""
    order_date = F.col("order_date")
    in_feature_window = order_date.between(F.lit(as_of - HORIZON), F.lit(as_of))
    in_label_window = (order_date > F.lit(as_of)) & (
        order_date <= F.lit(as_of + HORIZON)
    )
    return F.struct(
        F.datediff(F.lit(as_of), F.max(F.when(in_feature_window, order_date))).alias(
            "days_since_last_order"
        ),
        F.count_if(in_feature_window).alias("orders"),
        F.sum(F.when(in_feature_window, F.col("total_amount"))).alias("spent"),
        (F.count_if(in_label_window) == 0).alias("churned"),
    )


def _build_features(customers: DataFrame, snapshot_column: str) -> DataFrame:
    recency_days = F.col("days_since_last_order")
    avg_order_value = F.greatest(F.col("spent").cast("double"), F.lit(0)) / F.col(
        "orders"
    )
    features = F.array(
        recency_days, F.log1p(recency_days), F.log("orders"), F.log1p(avg_order_value)
    )
    active_customers = customers.select("customer_id", f"{snapshot_column}.*").filter(
        recency_days.isNotNull()
    )
    return active_customers.withColumn("features", array_to_vector(features))
