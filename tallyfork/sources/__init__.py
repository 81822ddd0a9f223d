"""Readers and writers for input tables, CSV exports, lookup tables and output tables."""
