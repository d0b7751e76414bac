"""Readers and writers: stored tables, delimited text, catalog tables and curated loads."""
