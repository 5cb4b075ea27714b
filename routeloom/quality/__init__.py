"""Declarative data quality checks for every layer."""
