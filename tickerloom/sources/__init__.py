"""Readers and writers for input tables, landed files and persisted stage tables."""
