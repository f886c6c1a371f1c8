"""Models trained on loan and balance history."""
