"""Readers for the landed tables, raw API records and boundary files."""
