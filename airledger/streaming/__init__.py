"""Structured Streaming jobs that incrementally update tables as flight files arrive."""
