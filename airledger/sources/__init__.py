"""Readers and writers for tables, landing files, the status log and the airport service."""
