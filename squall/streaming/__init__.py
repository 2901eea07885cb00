"""Structured Streaming versions of the cleaning and the reports.

Deliveries land as files in a folder; a file stream reads them in arrival
(modification time) order.  Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off, and writes its output so
that a replayed micro-batch never appears twice (Spark's file sink log, or
per-batch attempt folders of which readers take one).
"""
