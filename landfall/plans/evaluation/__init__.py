"""Accuracy evaluation for the baseline and logged forecasts."""
