"""Batch operators for shop data, with one package per domain.

In each package, the modules define transformations from a :class:`~tillwork.Shop` and feeds to DataFrames,
``jobs`` runs them on directories, and ``sql/`` holds an equivalent plain SQL query for each exact result.
"""
