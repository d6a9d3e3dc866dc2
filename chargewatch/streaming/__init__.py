"""Structured Streaming versions of the recharge jobs."""
