"""Declared schemas and readers for event exports, raw extract files and report requests."""
