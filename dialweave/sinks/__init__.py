"""Sinks: output directories overwritten on each run, and incrementally updated tables."""
