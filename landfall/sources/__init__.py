"""Readers for source files and typed tables, plus landing zone utilities."""
