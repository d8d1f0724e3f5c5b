"""Reusable DataFrame transformations with no aviation-specific logic."""
