"""Data I/O: raw tables and their schemas, shared storage and incrementally maintained tables."""
