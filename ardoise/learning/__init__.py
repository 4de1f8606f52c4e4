"""Models that impute missing directory data, persisted so that later loads can be scored without retraining."""
