"""Jobs that train models on the transaction history in a data directory.

Prediction jobs write their ``predictions`` and ``quality`` tables to ``destination``, log the evaluation metrics,
and return the predictions.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.learning import (
    anomalies,
    cancellation_risk,
    demand,
    recommendations,
    repeat_orders,
    segments,
)
from tillbook.learning.evaluation import PREDICTIONS, QUALITY, Evaluation
from tillbook.sources.tables import read_history
from tillbook.storage.workspace import resolve_output_folder

logger = logging.getLogger(__name__)


def _predict(
    model: Callable[[DataFrame], Evaluation],
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
) -> DataFrame:
    version = model(read_history(spark, data_dir)).store(
        resolve_output_folder(spark, destination, model.__name__)
    )
    logger.info(
        "%s on held-out data: %s",
        model.__name__,
        version.read(QUALITY).first().asDict(),
    )
    return version.read(PREDICTIONS)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and sales."""
    return segments.customer_segments(read_history(spark, data_dir))


def unusual_invoice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by how anomalous their lines are, for review before publishing."""
    return anomalies.unusual_invoice_scores(read_history(spark, data_dir))


def repeat_order_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days."""
    return _predict(repeat_orders.repeat_order_model, spark, data_dir, destination)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Predict each recent order's probability of a cancellation within 30 days."""
    return _predict(
        cancellation_risk.cancellation_risk_model, spark, data_dir, destination
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return _predict(
        recommendations.product_recommendations, spark, data_dir, destination
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Forecast monthly units per product, three months ahead."""
    return _predict(demand.product_demand_forecast, spark, data_dir, destination)
