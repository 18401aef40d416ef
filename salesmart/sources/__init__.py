"""Readers and writers at the edges: stored tables, landed CSV files, JDBC export."""
