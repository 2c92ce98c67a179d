"""Port volume, utilisation and congestion."""
