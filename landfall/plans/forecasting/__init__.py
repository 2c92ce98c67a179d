"""Forecasts for in-transit shipments."""
