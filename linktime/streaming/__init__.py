"""Persisted tables that are updated incrementally from a stream or a series of batches."""
