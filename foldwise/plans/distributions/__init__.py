"""Distributions of raw values across tables."""
