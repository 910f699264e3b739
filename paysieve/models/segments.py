"""Merchant segmentation by k-means clustering on payment activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.execution import checkpoint


def segment_merchants(
    payments: DataFrame, n_segments: int = 5, min_payments: int = 10, seed: int = 0
) -> DataFrame:
    """Return each merchant's payment count, mean amount, decline rate and k-means `segment`.

    Count and mean amount are log-transformed, then all three are standardized for equal weight.
    """
    merchants = checkpoint(
        payments.filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(
            F.expr("count(*) AS payments"),
            F.expr("double(sum(amount) * 100) / (count(*) * 100) AS mean_amount"),
            F.expr("count_if(status = 'declined') / count(*) AS decline_share"),
        )
        .filter(F.col("payments") >= min_payments)
    )
    if merchants.isEmpty():
        return merchants.withColumn("segment", F.lit(0))
    feature_array = F.array(F.log("payments"), F.log1p("mean_amount"), "decline_share")
    features = merchants.withColumn("traffic", array_to_vector(feature_array))
    scaler = StandardScaler(inputCol="traffic", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    return (
        kmeans.fit(features).transform(features).select(*merchants.columns, "segment")
    )
