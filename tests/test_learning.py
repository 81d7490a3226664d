"""Test that ML models match or beat simple baselines on held-out data, without data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storemart.learning import queries, recommendations
from storemart.learning.categories import predict_categories
from storemart.learning.churn import predict_churn
from storemart.learning.clusters import cluster_customers
from storemart.learning.forecast import count_daily_orders, forecast_orders
from storemart.learning.recommendations import PRIOR, recommend
from storemart.models.graph import Models
from storemart.schemas import CATEGORIES
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
    query_sql_definition,
)

MEASURES_SCHEMA = "customer_id bigint, recency_days int, orders bigint, revenue int"


@pytest.fixture
def large_dir(samples):
    return str(samples / "sf0.1")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_cluster_inertia_does_not_exceed_mean_split_baseline(spark, large_dir):
    customers = queries.customer_clusters(spark, large_dir).toPandas()
    rfm_sql = """SELECT customer_id, DATE '2026-03-31' - max(order_date), count(DISTINCT order_id),
        sum(total_amount) FROM fct_orders
        WHERE is_completed AND customer_id IS NOT NULL AND order_date <= DATE '2026-03-31'
        GROUP BY 1"""
    assert_same_rows(
        customers.values[:, :4], query_sql_definition(large_dir, "fct_orders", rfm_sql)
    )

    features = np.log1p(
        customers[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(groups):
        return (
            (features - features.groupby(groups).transform("mean")) ** 2
        ).values.sum()

    centroids = features.groupby(customers.cluster).mean()
    nearest = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest == customers.cluster).mean() >= 0.97
    assert compute_inertia(customers.cluster) <= compute_inertia(
        [features.recency_days > 0, features.orders > 0]
    )


def test_clustering_finds_four_segments_despite_outlier(spark):
    rng = random.Random(7)
    segments = [(5, 2, 50), (5, 60, 9000), (600, 2, 50), (600, 60, 9000)]
    rows = [
        (n, *(int(value * rng.uniform(1, 1.5)) for value in segments[n % 4]))
        for n in range(400)
    ]
    clustered = cluster_customers(
        create_df(spark, MEASURES_SCHEMA, [*rows, (401, 0, 10**6, 10**9)])
    )
    assert len({(row.customer_id % 4, row.cluster) for row in clustered.collect()}) == 4
    assert clustered.select("cluster").distinct().count() == 4


def test_identical_customers_share_a_cluster(spark):
    clustered = cluster_customers(
        create_df(spark, MEASURES_SCHEMA, [(n, 0, 1, -5) for n in range(3)])
    )
    assert collect_sorted_rows(clustered, "cluster") == [(0,)] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_risk_meets_auc_and_calibration_thresholds(spark, samples, scale):
    customers = queries.churn_risk(spark, str(samples / scale)).toPandas()
    expected_sql = """SELECT customer_id, min(DATE '2025-03-31' - order_date)
        FILTER (order_date <= DATE '2025-03-31') AS idle,
        NOT bool_or(order_date BETWEEN DATE '2025-04-01' AND DATE '2026-03-31')
        FROM stg_orders WHERE customer_id IS NOT NULL GROUP BY 1 HAVING idle <= 365"""
    assert_same_rows(
        customers.values[:, :3],
        query_sql_definition(samples / scale, "stg_orders", expected_sql),
    )

    baseline_auc = area_under_curve(customers.days_since_last_order, customers.churned)
    assert customers.risk.between(0, 1).all()
    assert area_under_curve(customers.risk, customers.churned) >= baseline_auc - 0.04
    assert abs(customers.risk.mean() - customers.churned.mean()) <= 0.1


def test_orders_after_cutoff_do_not_leak_into_churn_risk(spark, mixed_dir):
    orders = Models.in_folder(spark, mixed_dir)["fct_orders"]
    cutoff = queries.CHURN_CUTOFF
    past_orders = orders.where(F.col("order_date") <= F.lit(cutoff))
    risk_with_future, risk_without_future = (
        dict(collect_sorted_rows(predict_churn(df, cutoff), "customer_id", "risk"))
        for df in (orders, past_orders)
    )
    assert risk_with_future == pytest.approx(risk_without_future, abs=1e-6)


def test_churn_risk_uses_default_without_training_data(spark):
    schema = "customer_id int, order_date date, total_amount int"
    orders = create_df(spark, schema, [(1, date(2025, 1, 1), 5)])
    assert collect_sorted_rows(predict_churn(orders, date(2025, 1, 3))) == [
        (1, 2, True, 0.5)
    ]


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    purchases_sql = """SELECT customer_id, product_id, min(order_date) <= DATE '2025-09-30'
        FROM recognised_sales WHERE customer_id IS NOT NULL AND order_date <= DATE '2026-03-31'
        GROUP BY ALL"""
    purchases = query_sql_definition(large_dir, "recognised_sales", purchases_sql)
    train = {
        (customer, product) for customer, product, is_train in purchases if is_train
    }
    holdout = {
        (customer, product) for customer, product, is_train in purchases if not is_train
    }
    buyer_counts = Counter(product for _, product in train)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer, num_purchases in Counter(
            customer for customer, _ in train
        ).items()
        for product in [
            p for p in popular[: num_purchases + 10] if (customer, p) not in train
        ][:10]
    }

    recommended_df = queries.product_recommendations(spark, large_dir)
    predicted = set(collect_sorted_rows(recommended_df, "customer_id", "product_id"))
    assert len(predicted) == len(baseline) and not predicted & train
    assert len(predicted & holdout) >= 1.2 * len(baseline & holdout)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    subcategories = {
        product: rng.choice(["a", "b", "c", None]) for product in range(40)
    }
    products_by_customer = {
        customer: {int(rng.triangular(0, 40, 0)) for _ in range(rng.randint(1, 15))}
        for customer in range(30)
    }
    products_by_customer |= {30: set(range(38)), 31: set(range(40))}
    buyer_counts = Counter(
        product for products in products_by_customer.values() for product in products
    )

    def score(customer, product):
        same_subcategory = [
            other
            for other in buyer_counts
            if subcategories[other] == subcategories[product]
        ]
        affinity = len(
            products_by_customer[customer].intersection(same_subcategory)
        ) / sum(buyer_counts[p] for p in same_subcategory)
        weight = affinity + PRIOR / buyer_counts.total()
        return (
            buyer_counts[product]
            * weight
            / (len(products_by_customer[customer]) + PRIOR)
        )

    expected = [
        (customer, rank, product, score(customer, product))
        for customer, purchased in products_by_customer.items()
        for rank, product in enumerate(
            sorted(
                buyer_counts.keys() - purchased, key=lambda p: (-score(customer, p), p)
            )[:4],
            1,
        )
    ]
    purchases = [
        (customer, product)
        for customer, purchased in products_by_customer.items()
        for product in purchased
    ]
    recommended_df = recommend(
        create_df(spark, "customer_id bigint, product_id bigint", purchases),
        create_df(
            spark, "product_id bigint, subcategory string", list(subcategories.items())
        ),
        count=4,
    )
    assert_same_rows(recommended_df, expected)


def test_skewed_customer_is_distributed_across_partitions(spark, monkeypatch):
    original_positions = recommendations._positions
    captured_dfs = []

    def capture_positions(*args):
        captured_dfs.append(original_positions(*args))
        return captured_dfs[0]

    monkeypatch.setattr(recommendations, "_positions", capture_positions)
    purchases = spark.range(12_000).selectExpr(
        "id div 11990 AS customer_id", "id AS product_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        recommend(
            purchases, purchases.selectExpr("product_id", "'shelf' AS subcategory")
        )
        tasks = captured_dfs[0].selectExpr(
            "customer_id", "spark_partition_id() AS task"
        )
        partition_sizes = [
            n
            for _, n in tasks.where("customer_id = 0").groupBy("task").count().collect()
        ]
    assert len(partition_sizes) >= 4 and max(partition_sizes) < sum(partition_sizes) / 2


def test_categories_are_predicted_from_names(spark, large_dir):
    products = queries.product_category_fill(spark, large_dir).toPandas()
    labelled = products.dropna(subset="known_category")
    assert (
        products.product_id.is_unique
        and products.predicted_category.isin(CATEGORIES).all()
    )
    assert products.confidence.between(0, 1).all()
    assert (labelled.predicted_category == labelled.known_category).mean() >= 0.8


def test_own_label_does_not_leak_into_category_prediction(spark):
    other_products = [
        (1, "Vela roja", "Home"),
        (2, " VELA azul", "Home"),
        (3, "Atlas", "Books"),
    ]
    other_products.append((4, None, None))

    def predict_with_label(label):
        rows = [*other_products, (9, "vela única", label), (9, "Única", "Other")]
        products = create_df(
            spark, "product_id bigint, product_name string, category string", rows
        )
        return predict_categories(products).where("product_id = 9").first()[2:]

    assert predict_with_label("Sports") == predict_with_label("Other")
    assert predict_with_label("Books")[0] == "Home"


def test_forecast_beats_previous_month_mean_baseline(spark, large_dir):
    forecast = queries.daily_orders_forecast(spark, large_dir).toPandas()
    counts_sql = "SELECT region, order_date, count(DISTINCT order_id) FROM stg_orders GROUP BY ALL"
    counts = {
        (region, day): n
        for region, day, n in query_sql_definition(large_dir, "stg_orders", counts_sql)
    }
    february_mean = forecast.region.map(
        lambda region: sum(
            counts.get((region, date(2026, 2, day)), 0) for day in range(1, 29)
        )
        / 28
    )
    actual = [counts.get(key, 0) for key in zip(forecast.region, forecast.report_date)]
    assert list(forecast.actual_orders) == actual
    assert (forecast.groupby("region").size() == 28).all() and (
        forecast.forecast_orders >= 0
    ).all()
    error = (forecast.forecast_orders - actual).abs().sum()
    assert error <= 0.9 * (february_mean - actual).abs().sum()


def test_forecast_reproduces_weekly_seasonality(spark):
    days = [date(2025, 1, 6) + timedelta(n) for n in range(448)]
    rows = [("North", day, 100 * day.weekday()) for day in days if day.weekday()]
    rows += [("Closed", days[0], 1), ("Future", days[-1], 9)]
    counts = create_df(spark, "region string, report_date date, orders bigint", rows)
    forecast = forecast_orders(counts, days[0], days[-29]).toPandas()
    assert forecast.region.value_counts().to_dict() == {"North": 28, "Closed": 28}
    assert list(forecast.forecast_orders) == pytest.approx(
        list(forecast.actual_orders), abs=0.1
    )


def test_forecast_ignores_orders_outside_training_window(spark, mixed_dir):
    counts = count_daily_orders(Models.in_folder(spark, mixed_dir)["stg_orders"])
    start_date, end_date = queries.FORECAST_HISTORY
    train_counts = counts.where(
        F.col("report_date").between(F.lit(start_date), F.lit(end_date))
    )
    forecasts = (
        forecast_orders(df, start_date, end_date) for df in (counts, train_counts)
    )
    assert_same_rows(*(forecast.drop("actual_orders") for forecast in forecasts))
