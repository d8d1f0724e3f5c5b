"""Entry points that orchestrate several loads in sequence."""
