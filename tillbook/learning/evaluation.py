"""Container for a model's predictions and evaluation metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.storage.versions import Change, Version

PREDICTIONS = "predictions"
QUALITY = "quality"


class Evaluation(NamedTuple):
    """Predictions with holdout ground truth, and one row of metrics comparing the model with a baseline."""

    predictions: DataFrame
    quality: DataFrame

    def store(self, destination: str) -> Version:
        """Publish both tables in a single commit."""
        with Change(self.predictions.sparkSession, destination) as change:
            change.create(PREDICTIONS, self.predictions)
            change.create(QUALITY, self.quality)
        return change
