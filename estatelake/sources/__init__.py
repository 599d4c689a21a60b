"""Readers and writers for input tables, batch tables, page stores and CSV exports."""
