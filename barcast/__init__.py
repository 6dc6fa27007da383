"""barcast: time-series features and next-bar forecasting on price bars, on Spark.

The library is a set of functions from DataFrame to DataFrame (``operators``),
column expressions (``functions``), table readers (``sources``), whole jobs that
read named tables from a folder (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs as Spark plans; nothing is pulled through the
driver except one-row aggregates such as a time cutoff.
"""

__version__ = "0.1.0"
