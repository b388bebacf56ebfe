"""Repair conversation structure using minimum-cost edits."""
