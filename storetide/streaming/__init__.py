"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames and an output folder, and returns its active queries.
Given a trigger interval ``every``, such as "1 minute", they run until stopped; otherwise they process the
available data and terminate. Checkpoints are stored in the output folder, so restarting with the same folder
preserves exactly-once semantics. The named queries replay the tables of a data folder through these jobs.
"""
