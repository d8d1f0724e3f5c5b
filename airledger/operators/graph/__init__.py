"""Iterative graph algorithms over DataFrames of edges with columns ``src`` and ``dst``."""
