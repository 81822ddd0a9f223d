"""Imputation and forecasting models trained on Spark."""
