"""Sinks that write each batch exactly once and can be read back."""
