"""Structured Streaming forms of the scoring, cooldown, daily spend and forecast jobs.

Each function takes a streaming DataFrame and the folders for its sink and
checkpoint, starts the query and returns the ``StreamingQuery``. Results are
final per row once written, equal the batch jobs over the same rows, and
survive a stop and restart from the checkpoint.
"""
