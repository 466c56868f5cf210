"""Analytical reports on the arrivals and the analytic table."""
