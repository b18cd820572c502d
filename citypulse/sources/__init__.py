"""Readers for topics (message envelopes) and stored tables, batch and streaming."""

from citypulse.sources.tables import read_table, read_table_stream, table_path
from citypulse.sources.topics import TopicSource, read_topic, read_topic_stream

__all__ = [
    "TopicSource",
    "read_table",
    "read_table_stream",
    "read_topic",
    "read_topic_stream",
    "table_path",
]
