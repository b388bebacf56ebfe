"""Market basket analysis: products that are ordered together.

A basket is the set of distinct products in one order. Quantities are ignored, ids are not validated
against other tables, and baskets are counted in full regardless of size.
"""
