"""Driving agent queries: step audits, learned action values and trial reports."""
