"""Readers and writers: the draw store, staged result rows, delimited text,
workbooks, JSON exports and versioned snapshot tables."""
