"""Readers and writers: landed tables, CSV export lines and stored stage outputs."""
