"""Revenue and growth by month, year, day and location, and revenue forecasts."""
