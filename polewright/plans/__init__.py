"""Batch jobs that chain sources, features and models, and write their outputs."""
