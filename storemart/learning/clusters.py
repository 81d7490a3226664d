"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemart.functions.money import euros_or_zero
from storemart.session import cached, run_concurrently, materialized

_RFM_COLUMNS = ("recency_days", "orders", "revenue")
_SEEDS = (1, 2, 3)


def compute_rfm_metrics(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and revenue per customer from completed orders up to `as_of`."""
    is_eligible = F.col("is_completed") & (F.col("order_date") <= F.lit(as_of))
    return (
        orders.filter(is_eligible & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("orders"),
            euros_or_zero(F.sum("total_amount")).alias("revenue"),
        )
    )


def cluster_customers(rfm_metrics: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a `cluster` column by fitting k-means on the log-transformed, standardised RFM metrics.

    K-means can converge to a poor local optimum, for example by giving one outlier its own cluster.
    It is therefore run with several seeds, and the model with the lowest training cost is used.
    """
    rfm_metrics = materialized(rfm_metrics)
    if rfm_metrics.isEmpty():
        return rfm_metrics.withColumn("cluster", F.lit(0))

    log_features = F.array(
        *(F.log1p(F.greatest(F.col(name), F.lit(0))) for name in _RFM_COLUMNS)
    )
    customer_vectors = rfm_metrics.withColumn(
        "logarithms", array_to_vector(log_features)
    )
    scaler = StandardScaler(withMean=True, inputCol="logarithms", outputCol="features")
    customer_vectors = scaler.fit(customer_vectors).transform(customer_vectors)
    with cached(customer_vectors.select("features")) as features:
        models = run_concurrently(
            [partial(_fit_kmeans, features, clusters, seed) for seed in _SEEDS]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(customer_vectors).select(
        *rfm_metrics.columns, "cluster"
    )


def _fit_kmeans(features: DataFrame, clusters: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(features)
