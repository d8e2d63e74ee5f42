"""Structured Streaming jobs over the click stream and the order feed.

Each job reads its source as a stream, keeps its state in Spark's
checkpointed state store, and writes either to an exactly-once file sink or,
for results that change as late data arrives, to a keyed table that each
micro-batch replaces with a new version (idempotent per batch id, so a
replayed batch after a restart changes nothing).
"""
