"""Readers and writers for every file format, table and database used by the jobs."""
