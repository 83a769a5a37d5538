"""Structured Streaming versions of the incremental jobs.

Every stream writes through ``foreachBatch`` into a folder per micro-batch
(``<output>/batch_id=<n>``).  A micro-batch that is re-run after a failure carries the
same batch id and overwrites its own folder, and the checkpoint records which batches
committed, so a stop and restart neither loses nor repeats rows.  Readers resolve
the per-batch folders into the current table.
"""
