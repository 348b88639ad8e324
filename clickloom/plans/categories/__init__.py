"""Product category popularity by user segment and time period."""
