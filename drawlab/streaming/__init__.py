"""Structured Streaming jobs: the same operators applied to tables read as
streams, with checkpoints so a restarted job neither loses nor repeats rows."""
