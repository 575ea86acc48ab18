"""Catalogue table definitions and the plans that derive, validate and publish them."""
