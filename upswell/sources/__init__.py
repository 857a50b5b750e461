"""Data sources and storage: input tables, archive files and the warehouse."""
