"""Reusable DataFrame transformations for building jobs, independent of specific tables or paths."""
