"""Load health monitoring based on the audit log."""
