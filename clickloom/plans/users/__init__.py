"""User analytics: profiles, activity over time, linked accounts, orders and payments."""
