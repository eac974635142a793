"""Preparation of language-model training data: filters, near-duplicates, formatting and mixing."""
