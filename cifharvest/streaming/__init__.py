"""Structured Streaming versions of the incremental jobs.

Landed tables are read as file streams, so a new landing file becomes new
rows.  Each job checkpoints to its output folder; micro-batches are written
idempotently (one folder per epoch, overwritten on replay), so restarting from
the checkpoint neither loses nor repeats rows.  The public functions run the
stream to the end of the available input and return the result as read back.
"""

__all__ = [
           ]
