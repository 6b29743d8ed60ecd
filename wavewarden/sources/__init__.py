"""Readers and writers for tables, landing folders, stores, topics and run logs."""
