"""Incremental and streaming jobs.

- ``upsert``: keyed "latest wins" merges into Parquet tables partitioned by
  day and meter bucket; only the partitions a batch touches are rewritten.
- ``sources``: stream readers over the stored tables.
- ``alerts``: Structured Streaming decisions and alerts appended exactly once
  through the file sink and its checkpoint.
- ``rollup``: hourly means maintained from arriving minute readings.
- ``scoring``: segment scores maintained from arriving hourly readings.
"""
