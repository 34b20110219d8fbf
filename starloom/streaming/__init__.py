"""Streaming ingestion of CRM deliveries and landed files.

Each job processes all available data and then stops. Checkpoints are stored in the warehouse, so the next run resumes
without losing or duplicating rows, even after a crash. Deliveries can arrive out of order and arbitrarily late, so
there are no watermarks: state grows with the number of keys and is stored on disk by RocksDB.
"""
