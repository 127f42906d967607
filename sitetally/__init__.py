"""Spark jobs that build web analytics reports from raw event exports."""
