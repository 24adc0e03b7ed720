"""Batch pipelines that chain operators and models to turn input data into published tables."""
