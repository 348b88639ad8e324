"""Column expressions for parsing the shop's logs. All are independent of the session time zone."""
