"""Structured Streaming jobs. Each keeps its tables and its checkpoint under one folder."""
