"""Readers for the warehouse's input tables and storage for job output tables."""

from dayloom.sources.store import StoredTable
from dayloom.sources.tables import SCHEMAS, read_stream, read_table
from dayloom.sources.workspace import job_folder, materialize

__all__ = [
    "SCHEMAS",
    "StoredTable",
    "job_folder",
    "materialize",
    "read_stream",
    "read_table",
]
