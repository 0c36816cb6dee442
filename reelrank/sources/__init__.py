"""Readers, JSON payload parsing and writers."""
