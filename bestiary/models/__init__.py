"""Similarity searches and models that propose values for holes in the catalogue."""
