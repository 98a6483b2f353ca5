"""Analytical reports on lake tables. Reports take and return DataFrames; the caller handles persistence."""
