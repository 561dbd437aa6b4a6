"""Data I/O: schema definitions, log files, reports, keyed tables and scratch storage."""
