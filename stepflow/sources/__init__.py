"""Readers for the charting tables and writers for derived tables."""
