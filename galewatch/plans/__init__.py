"""Utilities for controlling Spark execution: lineage truncation and parallelism."""
