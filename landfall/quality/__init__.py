"""Data quality gates that fail invalid loads, and reports that diagnose data issues."""
