"""Models trained on transaction lines. Predictions are evaluated on a holdout of the most recent period."""
