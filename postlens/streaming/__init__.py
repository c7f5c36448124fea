"""Structured Streaming versions of the incremental jobs.

Every query keeps its state in the checkpoint folder under the shared work
folder and writes each micro-batch to a directory named by its batch id, so a
batch replayed after a restart overwrites its own output instead of adding to
it.  Final tables are read by compacting those batch outputs.
"""
