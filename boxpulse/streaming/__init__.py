"""Structured Streaming versions of the event-driven counts and of the five-minute tick.

Source tables are read as file streams; each query keeps a checkpoint in the
shared folder, so a restart resumes from the last committed batch without
losing or double-counting rows.  Per-day partial results (counts, distinct
keys, per-entity sums) are stored as tables and finished per period on read,
because distinct counts and net signs do not add across days.
"""
