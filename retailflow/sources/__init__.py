"""Table schemas, readers, writers and output folders."""

from retailflow.sources.tables import SCHEMAS, path_exists, read_files, read_raw_csv, read_table, require_path
from retailflow.sources.sinks import job_dir, read_csv, shared_dir, write_csv, write_parquet

__all__ = [
    "SCHEMAS",
    "path_exists",
    "read_files",
    "read_raw_csv",
    "read_table",
    "require_path",
    "job_dir",
    "read_csv",
    "shared_dir",
    "write_csv",
    "write_parquet",
]
