"""Preparation of language-model training data: extraction, filtering, mixing, packing, search."""
