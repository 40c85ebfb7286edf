"""Helpers of the jobs: storage helpers and DuckDB text for the SQL statements."""

from __future__ import annotations

import hashlib

from churnflow.storage import delete_own_path, input_fingerprint, log, path_exists

__all__ = ["delete_own_path", "folder_key", "input_fingerprint", "log", "path_exists", "sql_num"]


def sql_num(column: str) -> str:
    """DuckDB text for a double column with NaN read as NULL.

    The test is on the value's text form: DuckDB may fold ``isnan`` and ``= NaN`` to
    false from Parquet column statistics that do not record NaN.
    """
    return f"(CASE WHEN CAST({column} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {column} END)"


def folder_key(tables_dir: str) -> str:
    """A short name for a table folder, for the jobs' own folders in shared storage."""
    return hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
