"""Runtime utilities for Spark sessions, the shared file system and scratch storage."""
