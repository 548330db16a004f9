"""Structured Streaming jobs: alerts and ingestion as transactions arrive.

Rules that look at one transaction are a stream-static join followed by a
filter, written to a file sink whose checkpoint makes every alert appear
exactly once across restarts. Jobs that need history (rolling totals, the
first version of a key) run each micro-batch through ``foreachBatch`` against
a :class:`~ledgerlens.sources.store.TableStore`; every batch is committed in
one step and skips rows already stored, so a replayed batch changes nothing.
"""
