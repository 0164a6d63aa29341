"""Failure prediction models trained on the feature table, always with out-of-time validation."""
