"""Corpus operators for preparing text for language-model training."""
