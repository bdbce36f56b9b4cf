"""Typed readers: source tables, the day-partitioned log, seeds, payloads."""

from adoptlens.sources.tables import read_table, read_log, table_path, stream_table
from adoptlens.sources.seeds import load_seed
from adoptlens.sources.payloads import snapshot_readings, validate_payloads, accepted_runs

__all__ = [
    "read_table", "read_log", "table_path", "stream_table", "load_seed",
    "snapshot_readings", "validate_payloads", "accepted_runs",
]
