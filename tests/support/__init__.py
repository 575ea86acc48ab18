"""Synthetic source data and shared test helpers."""
