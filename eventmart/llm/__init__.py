"""Operators for building language-model training data: filtering, deduplication, tokens, archives."""
