"""Predict each customer's probability of ordering again within 90 days.

Customer snapshots are built at several cutoffs, with features from activity up to the cutoff and a label from the
following 90 days. The model trains on the earlier cutoffs, and the latest is held out for scoring. If the history is
too short, the model trains on a shorter horizon and its probabilities are extrapolated to 90 days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.learning.classifier import classifier_quality, fit_probability
from tillbook.learning.evaluation import Evaluation
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint

HORIZON_DAYS = 90
# Training cutoffs go back a year where history allows, to cover all seasons.
TRAINING_CUTOFFS = 4
YEAR_DAYS = 365
# Shape parameter of the gamma distribution of order rates among customers with similar features.
RATE_SHAPE = 2


def _choose_horizon_and_cutoffs(training_days: int) -> tuple[int, list[int]]:
    """Return the training horizon and cutoffs (days before the data ends), leaving a horizon on each side of a cutoff."""
    horizon = min(HORIZON_DAYS, max(training_days // 3, 1))
    span_days = max(min(training_days - horizon, YEAR_DAYS) - horizon, 0)
    offsets = {
        span_days * step // (TRAINING_CUTOFFS - 1) for step in range(TRAINING_CUTOFFS)
    }
    return horizon, [HORIZON_DAYS + horizon + offset for offset in sorted(offsets)]


def _build_snapshots(visits: DataFrame, horizon: int, cutoffs: list[int]) -> DataFrame:
    """Build one row per cutoff and customer with a sale on or before that cutoff."""
    days_before_cutoff = F.col("age") - F.col("cutoff")
    label_window_days = F.when(F.col("cutoff") == HORIZON_DAYS, HORIZON_DAYS).otherwise(
        horizon
    )
    return (
        visits.withColumn("cutoff", F.explode(F.lit([HORIZON_DAYS, *cutoffs])))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(days_before_cutoff >= 0, days_before_cutoff)).alias(
                "days_away"
            ),
            F.max(days_before_cutoff).alias("tenure_days"),
            F.count_if(days_before_cutoff >= 0).alias("visits"),
            F.count_if(days_before_cutoff.between(0, horizon - 1)).alias(
                "latest_visits"
            ),
            F.count_if(days_before_cutoff.between(0, 3 * horizon - 1)).alias(
                "recent_visits"
            ),
            F.bool_or(days_before_cutoff.between(-label_window_days, -1)).alias(
                "ordered_again"
            ),
        )
        .filter(F.col("visits") > 0)
    )


def _visit_rate(horizon: int) -> Column:
    return F.col("visits") / (F.col("tenure_days") + horizon)


def _build_features(horizon: int, history_days: int) -> list[Column]:
    observed_fraction = F.least(
        (history_days - F.col("cutoff")) / (3 * horizon), F.lit(1)
    )
    return [
        F.log1p("days_away"),
        F.col("days_away") / horizon,
        F.log(_visit_rate(horizon)),
        F.log1p(_visit_rate(horizon) * F.col("days_away")),
        F.log1p("latest_visits"),
        F.log1p(F.col("recent_visits") / observed_fraction),
    ]


def _extrapolate_probability(probability: Column, horizon: int) -> Column:
    """Extrapolate the probability from the training horizon to 90 days.

    It is not simply compounded, because customers who do not order in the first horizon have lower order rates.
    """
    scale = (1 - probability) ** (-1 / RATE_SHAPE) - 1
    return 1 - (1 + scale * HORIZON_DAYS / horizon) ** -RATE_SHAPE


def repeat_order_model(transactions: DataFrame) -> Evaluation:
    """Score every customer seen before the last 90 days. The baseline ranks customers by recency."""
    age = F.datediff(models.latest_date(transactions), "transaction_date").alias("age")
    purchase_dates = (
        models.filter_known_sales(transactions)
        .select("customer_id", "transaction_date")
        .distinct()
    )
    visits = checkpoint(purchase_dates.select("customer_id", age))
    history_days = visits.agg(F.max("age") + 1).first()[0] or 0
    horizon, cutoffs = _choose_horizon_and_cutoffs(history_days - HORIZON_DAYS)

    snapshots = checkpoint(_build_snapshots(visits, horizon, cutoffs))
    is_holdout = F.col("cutoff") == HORIZON_DAYS
    features = _build_features(horizon, history_days)
    expected_visits = _visit_rate(horizon) * horizon
    model = fit_probability(
        snapshots.filter(~is_holdout),
        features,
        "ordered_again",
        prior_odds=expected_visits,
    )
    predictions = snapshots.filter(is_holdout).withColumn(
        "probability", _extrapolate_probability(model.probability, horizon)
    )
    metrics = classifier_quality(
        predictions,
        "ordered_again",
        -F.col("days_away"),
        f"{model.method} of {horizon} days",
    )
    return Evaluation(
        predictions.select("customer_id", "ordered_again", "probability"), metrics
    )
