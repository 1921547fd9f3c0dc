"""Readers and writers for the input tables, their raw files and the attribute catalogue."""
