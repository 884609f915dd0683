"""Boosted-tree regression on MLlib: feature encoding, training, persistence and model selection."""
