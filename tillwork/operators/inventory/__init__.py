"""Inventory operators: stock levels, movements, allocation and days of cover."""
