"""Structured Streaming versions of the jobs.

Each function takes streaming DataFrames and an output directory, and returns the queries it started.
With ``every`` unset, the queries process all available input and stop; with a trigger interval such
as ``"1 minute"`` they keep running. Checkpoints and state are stored in the output directory, so
restarting a job with the same directory resumes it without data loss or duplicates.

The log has dates but no timestamps, and rows can arrive weeks late, so no watermarks are used. Late
data is never dropped, and results do not depend on arrival order or micro-batch size.
"""
