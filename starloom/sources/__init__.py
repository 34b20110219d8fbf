"""Data sources and storage: feeds, input tables, warehouse tables and scratch space."""
