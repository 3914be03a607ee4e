"""Sinks for publishing data to folders and catalog tables."""
