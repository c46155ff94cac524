"""Plan log reads: compute batch boundaries and partition reads across tasks."""
