"""Readers, sinks and the snapshot store."""

from linetally.sources.tables import LINE_SCHEMA, ACCESS_SCHEMA, read_lines, table_path
from linetally.sources.text import text_scan, text_scan_with_file
from linetally.sources.sinks import clustered_sink, text_sink, write_quarantine, save_result
from linetally.sources.workspace import work_dir
from linetally.sources.store import SnapshotStore
from linetally.sources.updates import UpdateLog

__all__ = [
    "UpdateLog",
    "LINE_SCHEMA",
    "ACCESS_SCHEMA",
    "read_lines",
    "table_path",
    "text_scan",
    "text_scan_with_file",
    "clustered_sink",
    "text_sink",
    "write_quarantine",
    "save_result",
    "work_dir",
    "SnapshotStore",
]
