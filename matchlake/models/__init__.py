"""Rating and prediction models trained on the clean tables."""
