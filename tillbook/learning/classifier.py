"""Binary classifier training and evaluation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.session import run_concurrently, create_literal_df


class FittedModel(NamedTuple):
    """A fitted model as a column expression, with a description of the training method."""

    probability: Column
    method: str


def fit_probability(
    training: DataFrame,
    features: Sequence[Column],
    label_column: str,
    prior_odds: Column,
) -> FittedModel:
    """Fit a logistic regression with the log of ``prior_odds`` as an offset. ``training`` should be checkpointed.

    Pseudo-observations around the feature means shrink the model towards the prior, keeping coefficients finite
    even if a class is rare or absent. Real data quickly outweighs them, so one method works at any sample size.
    """
    observations = training.select(
        F.array(*features).alias("features"),
        F.col(label_column).cast("double").alias("label"),
        F.log(prior_odds).alias("offset"),
    )
    count, *means = observations.agg(
        F.count("*"), *(F.avg(F.col("features")[i]) for i in range(len(features)))
    ).first()
    pseudo_observations = [
        (
            [
                (mean or 0.0) + step * (i == perturbed_index)
                for i, mean in enumerate(means)
            ],
            0.5,
            0.0,
        )
        for perturbed_index in range(len(means))
        for step in (-1, 1)
    ]
    examples = observations.union(
        create_literal_df(
            training.sparkSession, pseudo_observations, observations.schema
        ).coalesce(1)
    )
    weighted = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "weight": F.when(F.col("label") == 0.5, 0.25).otherwise(1.0),
        }
    )
    # Iteratively reweighted least squares converges in a few passes over the data; gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", offsetCol="offset", weightCol="weight", tol=1e-3
    )
    model = regression.setRegParam(1e-3).fit(weighted)
    logit = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return FittedModel(
        1 / (1 + F.exp(-logit) / prior_odds), f"logistic regression on {count} examples"
    )


def classifier_quality(
    scored: DataFrame, label_column: str, baseline: Column, method: str
) -> DataFrame:
    """Return one row of metrics: ROC AUC versus ``baseline``, and Brier score versus a constant predictor."""
    label = F.col(label_column).cast("double")

    def compute_auc(score: Column) -> float:
        predictions = scored.select(
            score.cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)

    auc, baseline_auc = run_concurrently(
        scored.sparkSession, compute_auc, [F.col("probability"), baseline]
    )
    has_both_classes = F.var_pop(label) > 0
    return scored.agg(
        F.lit(method).alias("method"),
        F.count("*").alias("scored_rows"),
        F.count_if(label_column).alias("positive_rows"),
        F.when(has_both_classes, auc).alias("roc_area"),
        F.when(has_both_classes, baseline_auc).alias("baseline_roc_area"),
        F.avg((F.col("probability") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("constant_squared_error"),
    )
