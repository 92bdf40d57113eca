"""Customer segmentation on recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.transactions import dated_sales

RFM_FEATURES = ["recency_days", "frequency", "monetary"]


def rfm_features(raw_transactions: DataFrame) -> DataFrame:
    """``customer_id, recency_days, frequency, monetary`` per customer with a valid day.

    Recency counts days to the latest day of the whole table (a scalar
    subquery); frequency counts distinct days; monetary sums non-null prices.
    """
    sales = dated_sales(raw_transactions)
    latest = sales.agg(F.max("day")).scalar()
    return (
        sales.groupBy("customer_id")
        .agg(
            F.max("day").alias("_last"),
            F.count_distinct("day").alias("frequency"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("monetary"),
        )
        .select(
            "customer_id",
            F.datediff(latest, F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            "monetary",
        )
    )


def fit_segments(features: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20) -> PipelineModel:
    """Scale each feature by its sample standard deviation (no centring) and
    cluster with k-means under squared Euclidean distance."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=RFM_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=False, withStd=True),
            KMeans(
                featuresCol="_scaled",
                predictionCol="segment",
                k=k,
                seed=seed,
                maxIter=max_iter,
                tol=0.0,
                distanceMeasure="euclidean",
            ),
        ]
    )
    return pipeline.fit(features)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id, recency_days, frequency, monetary, segment``."""
    return model.transform(features).select(
        "customer_id", *RFM_FEATURES, F.col("segment").cast("int").alias("segment")
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """``segment, n_customers, avg_recency_days, avg_frequency, avg_monetary``."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
        F.avg("monetary").alias("avg_monetary"),
    )
