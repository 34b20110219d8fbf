"""Validate landed CSV files, represented as lines tagged with their ``feed``, and load the valid records."""
