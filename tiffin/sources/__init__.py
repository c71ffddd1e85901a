"""Data sources and sinks: CSV exports, raw feeds, the warehouse and scratch storage."""
