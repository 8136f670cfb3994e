"""Reusable DataFrame operators: ordering, keys, lookups and data-quality checks."""
