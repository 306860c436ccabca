"""Readers and writers for typed tables, CSV exports, text reports and intermediate results."""
