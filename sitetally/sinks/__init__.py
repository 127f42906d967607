"""Sinks for Parquet tables and a relational database, plus progress tracking for completed steps."""
