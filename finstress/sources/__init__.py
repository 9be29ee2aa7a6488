"""Readers and writers for source tables, incoming CSV files, exports and the warehouse."""
