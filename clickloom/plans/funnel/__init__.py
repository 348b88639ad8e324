"""Funnel analysis of page transitions and the paths that lead to an order."""
