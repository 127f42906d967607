"""Structured Streaming jobs over incoming files.

Each job processes the available files and returns its table; with a trigger interval in ``every`` (such as
``"1 minute"``) it keeps running instead. Calling it again with the same ``output`` resumes from its
checkpoint. Events may arrive hours late and must still be counted, so none of the jobs uses a watermark.
"""
