"""Readers for the raw inputs: CSV scrapes, the category table and book files."""
