"""Declared schemas and readers for landed tables, CSV files and the services' JSON and XML responses."""
