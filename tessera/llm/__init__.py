"""Operators for preparing language-model training data, each a DataFrame function over a text table."""
