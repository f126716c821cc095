"""Helpers to register and refresh external tables in the session catalog."""

from __future__ import annotations

from urllib.parse import unquote

from rooftree.sources import folders
from rooftree.sources.tables import ParquetTable


def quote_identifier(*parts: str) -> str:
    """Join `parts` into a backtick-quoted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def literal(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(table: ParquetTable, name: str, *extra_clauses: str) -> None:
    """Register `table` as an external table unless `name` already exists, then refresh it."""
    # The catalog would resolve a relative path against the database location.
    options = {**table.options, "path": folders.qualify_path(table.spark, table.path)}
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema.toNullable().toDDL()})",
        f"USING {table.file_format}",
        f"OPTIONS ({', '.join(f'{key} {literal(value)}' for key, value in options.items())})",
        *extra_clauses,
    ]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
    table.spark.sql(" ".join(clauses))
    refresh_table(table, name)


def refresh_table(table: ParquetTable, name: str) -> None:
    """If `name` is registered, point it at the table's current version and recover its partitions.

    A catalog entry that points to an unrelated location keeps its definition.
    """
    spark = table.spark
    if not spark.catalog.tableExists(name):
        return
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    is_partitioned = "# Partition Information" in metadata
    current_path = folders.qualify_path(spark, table.path)
    inactive_paths = {folders.qualify_path(spark, path) for path in table.places} - {
        current_path
    }
    if (
        folders.qualify_path(spark, unquote(metadata.get("Location", current_path)))
        in inactive_paths
    ):
        if is_partitioned:
            # Recreate the table because each partition has its own location. Dropping an external
            # table does not delete its files.
            spark.sql(f"DROP TABLE {name}")
            return register_table(table, name)
        spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(current_path)}")
    if is_partitioned and table.exists():
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
