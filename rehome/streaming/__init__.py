"""Structured Streaming versions of jobs that must keep up with appended rows.

Each job reads a table folder as a stream of appended files, keeps its
progress in a checkpoint under the session's workspace, and can be stopped
and started again: a restarted job resumes from the checkpoint and neither
loses nor repeats rows. ``run_*`` functions process everything available
(``trigger(availableNow=True)``) and return the sink read back.
"""
