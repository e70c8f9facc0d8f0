"""Reusable column expressions, independent of any table or file."""
