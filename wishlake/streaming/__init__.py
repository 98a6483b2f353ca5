"""Incremental jobs. Each run processes the files added since the previous run, updates its table and exits."""
