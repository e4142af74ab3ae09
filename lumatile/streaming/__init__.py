"""Structured Streaming jobs that incrementally update stored results as data arrives.

Each job returns a `DataStreamWriter` that checkpoints under its output location. Start it with any
trigger, or pass it to `feeds.run_until_caught_up`. When restarted on the same location, it resumes
from its checkpoint. None of the jobs uses a watermark, because late data must not be dropped.
"""
