"""Transformations from DataFrames or a ``FeatureSet`` to DataFrames. They do not read paths or write tables."""
