"""Declared schemas, table readers and snapshot writers."""
