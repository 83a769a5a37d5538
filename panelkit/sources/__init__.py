"""Reading, ingesting and publishing tables."""

from panelkit.sources.tables import SCHEMAS, load_table, table_path

__all__ = ["SCHEMAS", "load_table", "table_path"]
