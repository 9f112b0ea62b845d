"""Delay classifiers: features, training, model versioning, scoring and evaluation."""
