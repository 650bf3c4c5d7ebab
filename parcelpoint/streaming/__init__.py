"""Structured Streaming forms of the geocoder and of the inspection counts.

Every stream processes all available input and stops (``availableNow``),
keeps its progress and state in a checkpoint folder so that a restart
resumes where it stopped, and writes each micro-batch once to its own
folder, so a replayed batch finds its output done and leaves no duplicate.
"""

from parcelpoint.streaming.incremental import incremental_geocode
from parcelpoint.streaming.inspections import daily_inspection_counts, streaming_passed_finals
from parcelpoint.streaming.write_back import streaming_write_back

__all__ = ["daily_inspection_counts", "incremental_geocode", "streaming_passed_finals", "streaming_write_back"]
