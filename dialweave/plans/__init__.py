"""Transformation logic for each job, written as DataFrame-to-DataFrame functions.

Inputs come from files (``dialweave.jobs``), tables (``dialweave.queries``) or streams (``dialweave.streaming``).
"""
