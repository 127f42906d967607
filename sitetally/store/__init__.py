"""Jobs that load, validate and maintain the event store and its derived tables.

Each job writes its tables under ``output`` and is idempotent: calling it again with the same ``output``
resumes or reruns it without creating duplicates.
"""
