"""Shared utilities for the training-data operators: Arrow batching, word tokenization, vectors and row keys."""
