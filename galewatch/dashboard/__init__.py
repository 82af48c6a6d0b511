"""Filters and KPIs for the forecast dashboard."""
