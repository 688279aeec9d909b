"""feedlens: product analytics over the event logs of a feed-and-messenger app, on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so Catalyst prunes columns, pushes date filters into the
Parquet scan and plans the shuffles.  The ``plans`` package wires the operators
into the named jobs (reports, ETL loads, experiment and forecast analyses).
"""

__version__ = "0.1.0"
