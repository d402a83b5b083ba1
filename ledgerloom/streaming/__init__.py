"""Structured Streaming forms of the landing, validation, mart and lifecycle jobs."""
