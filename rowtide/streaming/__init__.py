"""Checkpointed streaming queries and the tables they maintain."""
