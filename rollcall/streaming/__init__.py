"""Structured Streaming forms of the insert, purge and cleaning jobs."""
