"""Readers and writers for the broker records and the stored tables."""
