"""Streaming sinks, exactly-once JDBC output and query runners."""

from tidemark.streaming.changes import read_latest, to_changes
from tidemark.streaming.runner import drain, stop
from tidemark.streaming.sinks import (
    read_snapshot,
    to_live_table,
    to_parquet,
    to_snapshots,
    to_table,
)

__all__ = [
    "drain",
    "read_latest",
    "read_snapshot",
    "stop",
    "to_changes",
    "to_live_table",
    "to_parquet",
    "to_snapshots",
    "to_table",
]
