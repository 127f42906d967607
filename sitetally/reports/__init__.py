"""Jobs that publish the report tables, individually or as suites.

Every job takes a Spark session and a data directory, overwrites its table under ``output`` (by default a new
directory under ``spark.checkpoint.dir``) and returns the stored rows.
"""
