"""Predict student pass/fail outcomes and identify at-risk students before the exam."""
