"""Gold layer: views and tables published to analysts."""
