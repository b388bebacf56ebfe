"""Read-optimized copies of tables, similar to database indexes and materialized views."""
