"""Analyses of silver forecasts, which retain every revision of each city-day."""
