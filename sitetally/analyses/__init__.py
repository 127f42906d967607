"""Questions over the whole history that the fixed report tables cannot answer.

Each takes a session and a data folder and returns a DataFrame, which the caller may store or refine.
"""
