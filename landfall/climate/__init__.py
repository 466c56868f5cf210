"""Monthly time series and coordinates of temperature stations."""
