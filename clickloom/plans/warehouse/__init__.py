"""Warehouse loading, type conversion and data quality checks for the raw tables."""
