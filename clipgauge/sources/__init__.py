"""Readers and writers for input tables, incoming CSV files, reports and persisted tables."""
