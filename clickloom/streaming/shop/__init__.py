"""Streaming jobs over shop actions. All of them accept arbitrarily late data."""
