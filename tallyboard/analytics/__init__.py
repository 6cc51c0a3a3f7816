"""Analyses of revenue, engagement, usage and account structure that go beyond single metrics."""
