"""Algorithms on undirected graphs.

A graph is a DataFrame of distinct edges with the columns ``low`` and ``high``, where ``low < high``.
"""
