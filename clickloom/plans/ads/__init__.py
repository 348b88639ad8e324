"""Batch jobs over the stored ad-click log: billing, audiences, fraud and table maintenance."""
