"""Parameterised, paginated API queries and dashboard datasets."""
