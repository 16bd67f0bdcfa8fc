"""Readers and writers: tables, raw logs, message streams and versioned outputs."""
