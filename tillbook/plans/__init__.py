"""DataFrame plans for the models, the six reports and the dashboard datasets."""
