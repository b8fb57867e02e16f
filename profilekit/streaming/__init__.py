"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run in ``out_dir`` and returns the output
table. With an interval such as ``every="1 minute"``, it keeps running and polls for new files instead.
"""
