"""Readers that map files, text deliveries, messages and external systems to a common schema."""
