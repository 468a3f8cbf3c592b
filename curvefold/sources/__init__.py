"""Sources and sinks: Parquet tables, catalogue text and stage outputs."""

from curvefold.sources.catalog_text import (
    bad_catalog_lines,
    classify_lines,
    parse_catalog_lines,
    read_catalog_text,
    scan_text_catalog,
)
from curvefold.sources.sinks import write_parquet, write_per_station, write_rebalanced
from curvefold.sources.tables import (
    read_parquet,
    read_station_datasets,
    read_table,
    table_path,
)

__all__ = [
    "bad_catalog_lines",
    "classify_lines",
    "parse_catalog_lines",
    "read_catalog_text",
    "read_parquet",
    "read_station_datasets",
    "read_table",
    "scan_text_catalog",
    "table_path",
    "write_parquet",
    "write_per_station",
    "write_rebalanced",
]
