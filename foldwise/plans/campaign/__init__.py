"""Sales calls: predicting subscriptions from class-imbalanced data."""
