"""Graph analysis of airports and flights."""
