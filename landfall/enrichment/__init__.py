"""Enrich arrivals with dates, demographics, climate data and code descriptions."""
