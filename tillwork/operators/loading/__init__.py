"""Create and load tables, enforcing their schemas and key constraints."""
