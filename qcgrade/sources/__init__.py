"""Reading the source tables and writing review outputs."""

from qcgrade.sources.readers import SourceTables, read_table, read_tables
from qcgrade.sources.schemas import REQUIRED_COLUMNS, TABLE_NAMES

__all__ = ["SourceTables", "read_table", "read_tables", "REQUIRED_COLUMNS", "TABLE_NAMES"]
