"""Price history, price outliers and duplicate product listings."""
