"""Readers and writers for text files, delimited text, stored tables and shared scratch space."""
