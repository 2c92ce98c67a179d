"""Regression models for days to unload.

Every estimator is a frozen dataclass of hyperparameters whose ``fit`` takes a DataFrame with a label column ``y``.
Every fitted model is a Spark ML ``Transformer`` that adds the prediction column ``y_hat``.
"""
