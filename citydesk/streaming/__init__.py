"""Structured Streaming jobs.

Each stream reads its source as files with a checkpoint and hands every
micro-batch to ``foreachBatch``, which merges it into versioned tables; a batch
replayed after a failure rewrites exactly what it wrote before.  None uses a
watermark: a late row must still win or still count.
"""
