"""Readers of landed extracts, lookup files, CSV files and the published lake."""
