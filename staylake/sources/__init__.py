"""Readers and writers: source tables, CSV landing files, JDBC and versioned tables."""
