"""Row filters and joins across the five foreign key relationships."""
