"""Detect and redact passwords, keys and tokens in text, based on the names they are assigned to."""
