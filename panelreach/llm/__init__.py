"""Operators for preparing language-model training data: each works on whole Spark tables."""
