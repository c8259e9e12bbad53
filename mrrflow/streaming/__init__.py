"""Continuous upkeep of staged and derived tables with Structured Streaming.

Every stream reads a feed as files land, keeps its progress in a checkpoint,
and merges each micro-batch into stored tables in ``foreachBatch``.  Merges
are written so that replaying a batch after a failure leaves the tables as
they were, which is what makes a restart neither lose nor repeat rows.
"""
