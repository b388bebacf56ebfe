"""Read shop tables, change feeds and raw dumps, and publish updated tables."""
