"""Sources: landed topics and folders of text files."""

from streamlens.sources.text import read_text_folder, write_text_folder
from streamlens.sources.topics import (
    distinct_records,
    read_landed_topic,
    read_topic,
    topic_records,
)

__all__ = [
    "distinct_records",
    "read_landed_topic",
    "read_text_folder",
    "read_topic",
    "topic_records",
    "write_text_folder",
]
