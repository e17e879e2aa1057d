"""Warehouse classifier: features, train/test split, random forest, k-NN and metrics."""
