"""Operators for preparing text, page and embedding corpora for model training."""
