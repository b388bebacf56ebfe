"""Customer activity analytics, identity resolution and fuzzy name search."""
