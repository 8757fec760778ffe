"""Readers and writers for input tables, the download feed, persisted tables and CSV outputs."""
