"""Model training, comparison and hyperparameter tuning."""
