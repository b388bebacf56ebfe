"""Row status codes used in the ``outcome`` column of reports and the ``reason`` column of rejected rows."""

ACCEPTED = "accepted"
ADJUSTED = "adjusted"
APPLIED = "applied"
BLANKED = "blanked"
DELETED = "deleted"
INSERTED = "inserted"
KEPT = "kept"
LOADED = "loaded"
PLACED = "placed"
REMOVED = "removed"
UPDATED = "updated"

# Rejection reasons, in order of precedence.
BAD_TYPE = "bad_type"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
STALE = "stale"
UNKNOWN_ID = "unknown_id"
MISSING_PARENT = "missing_parent"
HAS_CHILDREN = "has_children"
NEGATIVE_STOCK = "negative_stock"
PLACEHOLDER = "placeholder"
REJECTION_REASONS = (
    *(BAD_TYPE, NULL_KEY, DUPLICATE_KEY, STALE, UNKNOWN_ID),
    *(MISSING_PARENT, HAS_CHILDREN, NEGATIVE_STOCK, PLACEHOLDER),
)
