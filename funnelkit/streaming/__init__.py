"""Structured Streaming jobs over the milestone events and the order change feed."""
