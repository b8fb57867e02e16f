"""Readers and writers for tables, raw files, checkpoints and submissions."""
