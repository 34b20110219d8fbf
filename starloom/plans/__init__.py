"""Warehouse batch load: CSV feeds to bronze, bronze to silver, and silver to the gold star schema."""
