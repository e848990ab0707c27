"""Structured Streaming jobs that keep the service's tables current.

Each job reads its inputs as unbounded file streams with declared schemas,
keeps its progress in a checkpoint folder, and writes its effects so that a
replayed micro-batch gives the same table (exactly-once file sinks, or
``foreachBatch`` writes keyed by batch id).
"""
