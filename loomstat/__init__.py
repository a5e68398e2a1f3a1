"""loomstat: text statistics, least-squares fitting, reproducible synthetic
columns, measurement summaries and a page-word chain, as PySpark DataFrame and
Structured Streaming jobs.

Operators are plain functions that take and return DataFrames, so they compose
with ``DataFrame.transform``.  They use the caller's session, never collect
row-level data to the driver, and leave physical planning to Catalyst and
adaptive query execution.
"""

__version__ = "0.1.0"
