"""Data quality checks for constraints that Parquet does not enforce: types, keys and totals."""
