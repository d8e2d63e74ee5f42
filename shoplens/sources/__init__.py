"""Readers and writers: typed table reads, JSON ingest and export, publishing."""
