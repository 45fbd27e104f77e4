"""Insurance claims: profiling wide tables and predicting the cost of a claim."""
