"""Structured Streaming jobs: ingest, deduplicate, resample and featurize bar lines
as they arrive, score prediction requests, and monitor the serving log.

Every stream keeps its progress in a checkpoint folder.  Outputs are written per
micro-batch into ``batch_id=<n>`` folders with overwrite, so a batch replayed
after a failure replaces its own rows and a restart neither loses nor repeats
output.  Keyed tables are change logs: the current row of a key is its row in
the highest batch.
"""
