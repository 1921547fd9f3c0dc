"""DuckDB reference queries for the inventory jobs."""

from tastelab.sources.schemas import SCHEMAS

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS source, count(*) AS n_rows FROM {table}" for table in SCHEMAS
)
