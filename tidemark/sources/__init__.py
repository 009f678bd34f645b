"""Sources: stored event tables read as streams or batches, text-line feeds,
Kafka topics, and batch read-back of what a streaming sink has committed."""

from tidemark.sources.files import read_events, read_output, stored_stream, stored_table
from tidemark.sources.kafka import read_kafka

__all__ = [
    "read_events",
    "read_kafka",
    "read_output",
    "stored_stream",
    "stored_table",
]
