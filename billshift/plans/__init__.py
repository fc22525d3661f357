"""Whole jobs: each reads its tables from a snapshot folder and returns a DataFrame."""
