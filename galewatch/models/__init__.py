"""Models trained on forecast history."""
