"""Shared test data and assertion helpers."""
