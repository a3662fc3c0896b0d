"""Readers and writers for Parquet tables, CSV tables and labelled ``.dta`` files."""

from tallyfit.sources.dta import (
    attach_file_labels,
    decode_files,
    explode_records,
    label_dictionary,
    list_files,
    missing_reasons,
    read_dta,
)
from tallyfit.sources.dta_writer import write_dta
from tallyfit.sources.editions import compare_editions
from tallyfit.sources.tables import (
    partition_path,
    read_partition,
    read_results,
    read_table,
    table_path,
    write_partitions,
    write_results,
)

__all__ = [
    "attach_file_labels",
    "compare_editions",
    "decode_files",
    "explode_records",
    "label_dictionary",
    "list_files",
    "missing_reasons",
    "partition_path",
    "read_dta",
    "read_partition",
    "read_results",
    "read_table",
    "table_path",
    "write_dta",
    "write_partitions",
    "write_results",
]
