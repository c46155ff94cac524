"""Structured Streaming queries that move changes from sources to sinks."""

from rowtide.streaming.batch import Batch, Sink
from rowtide.streaming.landed import LandingSink
from rowtide.streaming.sinks import (
    AllOf,
    AppendSink,
    LiveTotalsSink,
    ReplicaSink,
    SoftDeleteSink,
    console_sink,
)
from rowtide.streaming.stream import ChangeStream, Patience, RunningStream

__all__ = [
    "AllOf",
    "AppendSink",
    "Batch",
    "ChangeStream",
    "LandingSink",
    "LiveTotalsSink",
    "Patience",
    "ReplicaSink",
    "RunningStream",
    "Sink",
    "SoftDeleteSink",
    "console_sink",
]
