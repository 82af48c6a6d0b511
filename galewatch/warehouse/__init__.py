"""Constraints, loading and maintenance for the star schema of cities and forecasts."""
