"""Forecasting and recommendation models trained on the source tables. All models are deterministic."""
