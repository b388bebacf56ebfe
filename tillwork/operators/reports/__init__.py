"""Sales and order reports.

Product reports sum order lines as ``revenue``. Order reports sum the recorded totals
as ``total_amount``. Each report aggregates by id before joining to look up names.
"""
