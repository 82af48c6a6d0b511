"""Batch entry points: each reads input paths, runs a pipeline stage and writes to output paths."""
