"""Readers and writers: declared table schemas, typed loads with quarantine, CSV files."""
