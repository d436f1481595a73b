"""Structured Streaming jobs: payload landing, live ingest and feature ingest.

Every job reads files as they land with a fixed schema, keeps its progress
in a checkpoint, and writes through ``foreachBatch`` into folders keyed by
micro-batch id or by (city, date) partitions, so a replayed batch rewrites
exactly what it wrote before and a restart neither loses nor repeats rows.
"""
