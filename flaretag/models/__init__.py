"""Distributed training of word embeddings and multi-label classifiers."""
