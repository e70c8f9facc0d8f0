"""Embedding whitening: mean and covariance (``moments``), eigenvectors (``refinement``) and projection (``model``)."""
