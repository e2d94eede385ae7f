"""Preparation of language-model training data: cleaning, filtering, encoding and sharding of documents."""
