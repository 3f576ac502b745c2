"""Readers and writers: raw exports (CSV, JSON Lines), source tables and
run-versioned stage snapshots."""
