"""Customer segmentation by recency, order count and sales (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analysis.customers import customer_profiles
from tillbook.session import run_concurrently
from tillbook.storage.workspace import checkpoint

RFM_FEATURES = ("recency_days", "completed_orders", "gross_sales")


def _build_feature_vector(profiles: DataFrame) -> Column:
    """Log-transform and standardise the RFM features so that no single feature dominates."""
    log_features = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
        for feature in RFM_FEATURES
    ]
    moments = profiles.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    standardised = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments)
    ]
    return array_to_vector(F.array(*standardised))


def customer_segments(
    transactions: DataFrame, num_segments: int = 5, num_initialisations: int = 3
) -> DataFrame:
    """Return each customer's profile and ``segment``.

    K-means can converge to a poor local minimum, so the lowest-cost model from several initialisations is used.
    """
    profiles = checkpoint(customer_profiles(transactions))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn("features", _build_feature_vector(profiles))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments - 1,
            maxIter=50,
            tol=0.01,
            predictionCol="segment",
        )
        for seed in range(num_initialisations)
    ]
    fitted_models = run_concurrently(
        profiles.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    return (
        min(fitted_models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
