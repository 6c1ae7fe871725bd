"""Sources and sinks: Parquet tables, raw CSV exports, JDBC reads and report exports."""

from feira.model import scan_table
from feira.sources.files import RAW_EXPORT, ingest_csv_tables, read_raw_csv
from feira.sources.jdbc import read_jdbc
from feira.sources.sinks import export_report, replace_folder_atomically

__all__ = [
    "scan_table", "RAW_EXPORT", "ingest_csv_tables", "read_raw_csv", "read_jdbc",
    "export_report", "replace_folder_atomically",
]
