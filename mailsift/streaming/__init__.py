"""Continuous jobs on Structured Streaming.

Every job takes a streaming DataFrame (or the path of a table to stream),
sink paths and a checkpoint folder, and returns the running StreamingQuery.
Sinks are exactly-once: the file sink commits each micro-batch through its
log, and ``foreachBatch`` writers replace the output of a replayed batch id
instead of appending it again. Restarting with the same checkpoint resumes
after the last committed batch.
"""

AVAILABLE_NOW = {"availableNow": True}
EVERY_30_SECONDS = {"processingTime": "30 seconds"}
