"""Metric operators: daily series of one run, changes, whole-log history, data quality and sketches."""
