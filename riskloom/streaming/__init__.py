"""Structured Streaming versions of the feature jobs."""
