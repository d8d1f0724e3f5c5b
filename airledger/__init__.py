"""Spark pipelines for flight, airline registry and airport data, from raw files to gold views."""
