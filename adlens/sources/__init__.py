"""Readers and writers: declared-schema scans, stamped snapshots, catalog tables."""
