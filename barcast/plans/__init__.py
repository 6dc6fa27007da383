"""Whole jobs: each reads named tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; the folder holds one ``<table>.parquet``
per table.  Jobs that write (models, run records, stream outputs) write under
the session's shared checkpoint folder (see :mod:`barcast.plans.workspace`).
"""
