"""Sources and sinks: pipe-delimited loan text and Parquet tables."""

from loanrisk.sources.tables import (
    VersionedTable,
    by_position,
    read_features,
    rename_features,
    scan_parquet,
    sink_features,
    sink_labels,
    write_table,
)
from loanrisk.sources.text import (
    Ingested,
    ingest_origination_files,
    ingest_performance_files,
    read_lines,
    scan_origination,
    scan_performance,
)

__all__ = [
    "Ingested",
    "VersionedTable",
    "by_position",
    "ingest_origination_files",
    "ingest_performance_files",
    "read_features",
    "read_lines",
    "rename_features",
    "scan_origination",
    "scan_parquet",
    "scan_performance",
    "sink_features",
    "sink_labels",
    "write_table",
]
