"""Resumable Parquet file streams and the stored tables they update incrementally."""

from tallyfit.streaming.streams import (
    append_rows,
    for_each_increment,
    publish_view,
    read_stream,
    stored_table,
    table_folder,
)
from tallyfit.streaming.table import MergeRule, StoredTable

__all__ = [
    "MergeRule",
    "StoredTable",
    "append_rows",
    "for_each_increment",
    "publish_view",
    "read_stream",
    "stored_table",
    "table_folder",
]
