"""Restartable streaming ingest of the rating log."""
