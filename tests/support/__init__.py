"""Shared test helpers. All rows and messages they generate are synthetic."""
