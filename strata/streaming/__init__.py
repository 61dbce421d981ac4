"""Structured Streaming loads over folders of dropped files.

Each stream runs with ``trigger(availableNow=True)``: it consumes whatever
input exists in bounded micro-batches and stops.  Progress lives in the
checkpoint folder, so a stopped or failed run resumes where it left off and a
rerun over consumed input adds nothing.
"""
