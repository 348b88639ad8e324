"""Session and visit analytics: time spans, lengths and outcomes."""
