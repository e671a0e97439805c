"""Reading raw inputs and writing tables."""

from ridgeline.sources.tables import read_table, scan_csv, scan_json, scan_parquet

__all__ = [
    "read_table",
    "scan_parquet",
    "scan_csv",
    "scan_json",
]
