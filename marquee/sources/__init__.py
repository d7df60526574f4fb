"""Readers and writers: typed TSV scans, delivered-line parsing and CSV export."""
