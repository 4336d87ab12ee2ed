"""Structured Streaming jobs that incrementally update output tables as data arrives.

Each job processes all available input, stops, and returns its table. When rerun with the same
``output_dir``, it resumes from its checkpoint, so input is neither lost nor double-counted.
``files_per_batch`` limits the micro-batch size, and ``poll_seconds`` keeps a job running.
"""
