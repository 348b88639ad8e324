"""Search analytics: keyword volume and success rates."""
