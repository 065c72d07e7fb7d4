"""Sinks: payloads shaped by Spark, and writers that deliver them.

Shaping (which rows, which fields, which text) is separate from transport,
so payloads can be checked as DataFrames and writers can be handed any
client. Writers run on executors, one client per partition.
"""
from streamlens.sinks.writers import (
    print_partitions,
    write_documents,
    write_hash_fields,
    write_topic,
)

__all__ = [
    "print_partitions",
    "write_documents",
    "write_hash_fields",
    "write_topic",
]
