"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``: ``capture_files``
(binaryFile rows of capture files), ``probe_messages`` (records of the probe
topic) and ``mac_vendors`` (the MAC vendor registry).
"""
