"""Readers for the dataset tables, delivered CSV files and the CSV record parser."""
