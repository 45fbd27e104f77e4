"""Spend analysis and segmentation of wholesale buyers."""
