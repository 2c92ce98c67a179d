"""Training tables and train/test splits."""
