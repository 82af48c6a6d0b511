"""Analytical reports on the warehouse tables."""
