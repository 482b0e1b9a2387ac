"""Readers and writers: raw files, lake tables, relational serving tables, landing."""
