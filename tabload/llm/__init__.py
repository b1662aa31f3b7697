"""Operators that prepare training data for language models from a document corpus."""
