"""Model training with MLlib. Evaluation uses a time-based holdout, never a random split."""
