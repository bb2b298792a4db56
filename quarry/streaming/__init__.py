"""Structured Streaming jobs: incremental loads and running tallies.

Every job reads a streaming source, keeps its state in a checkpoint
location, and writes through ``foreachBatch`` into a folder per micro-batch
(overwritten on replay) or through the exactly-once file sink, so a restart
after any stop neither loses nor repeats rows.
"""
