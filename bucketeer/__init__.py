"""Tag-and-store event pipelines and store analytics on Spark.

Sources emit text tuples, tagging stages append ``!! <stage>`` and restamp them,
and savers write rows keyed by a one-second time bucket and a version-1 time
UUID into a day-partitioned table, newest first within each bucket. The same
DataFrame operators run on batch tables and under Structured Streaming; the
reports read the store's write log, the landed source tuples, the worker logs
and the declared stream graphs.
"""

__version__ = "0.1.0"
