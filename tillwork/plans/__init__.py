"""Skew-resistant query patterns that keep work distributed when one key holds a large share of the rows."""
