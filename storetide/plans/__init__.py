"""Metrics defined as lazy DataFrame plans, grouped by subject area.

Each module defines DataFrame transformations, followed by the named queries, which take
``(spark, data_dir)`` and apply those transformations to the tables in a data directory.
"""
