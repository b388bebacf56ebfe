"""Approximate aggregations using mergeable, bounded-size sketches."""
