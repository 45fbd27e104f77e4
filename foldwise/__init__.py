"""Tabular analytics on Spark: profiling, model selection, segmentation and decision-log reports."""

__version__ = "0.1.0"
