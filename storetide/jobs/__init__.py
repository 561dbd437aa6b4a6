"""Batch jobs that write their results to storage.

Each job writes to its own subdirectories of the output directory, so jobs can share a directory and a rerun
overwrites only that job's previous output. The exception is the full run, which needs a dedicated directory.
The named queries run a job on the tables in a data directory and write to a new output directory in the
shared scratch space.
"""
