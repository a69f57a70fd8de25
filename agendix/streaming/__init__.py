"""Structured Streaming versions of the change-driven jobs.

Every job reads a landing folder of Parquet files as a stream, keeps its progress and state in
a checkpoint under the snapshot store, and makes each micro-batch's writes idempotent on the
batch id (a replayed batch overwrites its own output folder, or is skipped when its version is
already committed), so a stop and restart from the checkpoint loses and duplicates nothing.
Once the landing folder has been read completely the sinks hold exactly the batch result.
"""
