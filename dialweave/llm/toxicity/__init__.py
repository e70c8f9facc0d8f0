"""Toxicity classification. See ``classifier`` for training on labelled documents and scoring a corpus."""
