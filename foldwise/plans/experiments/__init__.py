"""Logs of past experiments: cross-validation scores, error curves and predictions."""
