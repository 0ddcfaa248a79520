"""Readers and writers: registry tables, raw log lines, per-flight CSV files."""
