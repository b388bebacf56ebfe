"""Quality filtering: compute text metrics once, record failed rules in a ledger, and apply versioned policies."""
