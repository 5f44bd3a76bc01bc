"""Structured Streaming versions of the ingest and report jobs.

Every job writes through ``foreachBatch`` into folders keyed by the batch id
(``batch_id=<n>``) with overwrite semantics, so a batch replayed after a
failure rewrites exactly its own output. Together with the query checkpoint
(offsets and operator state) this makes results independent of batch sizes,
stops and restarts.
"""
