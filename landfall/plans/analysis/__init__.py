"""Exploratory analysis of extracts, lanes and shipment journeys."""
