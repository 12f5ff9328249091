"""Readers and writers for landed lines, lake tables and the request feed."""
