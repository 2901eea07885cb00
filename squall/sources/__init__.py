"""Readers, writers and the load-once staging step."""

from squall.sources.csv import read_by_position, read_csv_table, write_csv_table
from squall.sources.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS
from squall.sources.staging import completed_attempt, stage_once
from squall.sources.tables import StormTables, load_storm_tables, read_table

__all__ = [
    "RAW_SCHEMA",
    "RAW_TEXT_COLUMNS",
    "read_csv_table",
    "read_by_position",
    "write_csv_table",
    "stage_once",
    "completed_attempt",
    "StormTables",
    "load_storm_tables",
    "read_table",
]
