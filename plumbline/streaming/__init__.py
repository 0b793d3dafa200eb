"""Structured Streaming jobs: the scorecard over streamed values and weekly export counts.

Both use foreachBatch. Each micro-batch stages a compact, batch-numbered slice of what it
read under the query's state folder; the slice is written only when that batch number has
no committed slice yet, so a batch replayed after a restart is never counted twice. The
stream's own checkpoint keeps the source offsets.
"""
