"""Readers and writers for text files, archive tables, stored tables and shared scratch space."""
