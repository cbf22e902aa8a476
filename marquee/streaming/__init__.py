"""Structured Streaming jobs.

Each job keeps its progress in a checkpoint folder and writes every micro-batch to a
folder named by the batch id, overwriting it.  After a stop, the restarted query replays
at most the unfinished batch into the same folder, so no row is lost or counted twice.
"""
