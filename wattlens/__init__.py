"""wattlens: analytics for household electricity meter readings on Apache Spark.

Every operator is a DataFrame-in, DataFrame-out function that works on many
meters at once (``keys``), so the same code serves one household or a fleet of
millions. Sub-packages:

- ``sources``: typed readers for the raw tables, text exports and JSON requests,
  and writers for CSV, JSON and atomically replaced Parquet tables.
- ``functions``: column expressions (number and time parsing, load bands,
  advice, time-of-day buckets).
- ``operators``: series operators (cleaning, resampling, windows, trend
  indices, segments, forecasts, statistics, rules, evaluation).
- ``models``: standardisation, PCA and an isolation forest grown on Spark.
- ``plans``: the end-to-end jobs, each a function of ``(spark, data_dir)``.
- ``streaming``: Structured Streaming and incremental (upsert) versions.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions that run in Python workers (growing and scoring isolation
# trees, the kernel density sum) are shipped by value, so executors need only
# NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
