"""Ready-made jobs over a folder of catalogue tables.

Each job takes ``(spark, root)`` where ``root`` is a folder holding the
tables as ``<name>.parquet`` and returns a lazy DataFrame; nothing is
collected to the driver.
"""
