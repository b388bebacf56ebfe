"""Batch inserts, updates and deletes that enforce key constraints."""
