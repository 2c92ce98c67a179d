"""Landfall: transit-time analytics and unload-date forecasts for ocean freight, on Spark."""

__version__ = "0.1.0"
