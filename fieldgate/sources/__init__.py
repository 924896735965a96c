"""Sources: Parquet table catalogs, JSON Lines folders and topic messages."""

from fieldgate.sources.json_lines import PERSON_SCHEMA, read_json_lines, read_lines, split_quarantine
from fieldgate.sources.tables import read_table
from fieldgate.sources.topic import decode_persons

__all__ = ["PERSON_SCHEMA", "decode_persons", "read_json_lines", "read_lines", "read_table", "split_quarantine"]
