"""Structured Streaming jobs.

Each job processes the available input files, stops, and returns its output table. Rerun it with
the same `output_dir` to resume from its checkpoint, or pass a trigger interval as `every` (such
as "1 minute") to keep it running.
"""
