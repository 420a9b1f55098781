"""Models trained on historical outcomes to prioritize items for manual review."""
