"""sheetwise: ranking, comparison and reconciliation reports as Spark DataFrame jobs.

Every operator is a function from DataFrames (and ``Column`` expressions) to a
DataFrame built only from Spark's own primitives, so Catalyst can push filters
into the Parquet scans, prune columns, and plan partial aggregation before each
shuffle.  Reports in :mod:`sheetwise.plans` compose the operators over the raw
tables; :mod:`sheetwise.streaming` holds the incremental key/value job.
"""

__version__ = "0.1.0"
