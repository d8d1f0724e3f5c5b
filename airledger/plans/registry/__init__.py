"""Current and historical views of the airline registry, and their joins to flights."""
