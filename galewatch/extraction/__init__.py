"""Extract forecasts for a list of cities from the live API or recorded responses."""
