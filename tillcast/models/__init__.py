"""Demand models, model evaluation and baseline forecasts."""
