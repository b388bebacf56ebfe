"""Detect licences mentioned in documents using ordered signature rules."""
