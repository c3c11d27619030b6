"""Structured Streaming jobs: store notifications and arriving series lines.

Keyed state lives in Spark's state store under the job's checkpoint. Each micro-batch
writes its changed rows with ``foreachBatch`` into a fresh folder named by the batch id;
readers take, per key, the row of the latest batch, so a replayed batch never
duplicates a result and nothing is ever overwritten.
"""
