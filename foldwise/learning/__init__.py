"""Distributed model training, with multiple folds and candidates sharing each pass over the data."""
