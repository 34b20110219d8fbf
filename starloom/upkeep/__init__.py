"""Warehouse maintenance: personal data erasure and small-file compaction."""
