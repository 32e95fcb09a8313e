"""Fitting, storing and explaining travel-time models."""
