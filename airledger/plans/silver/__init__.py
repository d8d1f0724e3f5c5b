"""Load landing files and raw record batches into the cleaned silver tables."""
