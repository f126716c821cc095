"""Register the staging views and marts in the lake's database, where they persist across builds."""

from __future__ import annotations

from rooftree.functions.listings import DERIVED_SQL
from rooftree.plans.staging import LOOKUP_COLUMNS, STAGED_COLUMNS
from rooftree.sources.catalog import create_database, register_sources, table_name
from rooftree.sources.lake import LISTINGS_TABLE, LOOKUP_TABLE, Lake
from rooftree.sources.naming import literal, register_table

LOOKUP_VIEW = "stg_postcode_lookup"
LISTINGS_VIEW = "stg_listings"
FEATURES_MART = "price_to_features"
STATIONS_MART = "price_to_stations"


def create_staging_views(lake: Lake) -> None:
    """Create both staging views over the registered daily files and the published lookup."""
    register_sources(lake)
    listings = table_name(lake, LISTINGS_TABLE)
    lookup = table_name(lake, LOOKUP_TABLE)
    derived_columns = ", ".join(f"{sql} AS {name}" for name, sql in DERIVED_SQL.items())
    _create_view(lake, LOOKUP_VIEW, f"SELECT {', '.join(LOOKUP_COLUMNS)} FROM {lookup}")
    _create_view(
        lake,
        LISTINGS_VIEW,
        f"""SELECT {", ".join(STAGED_COLUMNS)}
        FROM (SELECT *, {derived_columns} FROM {listings})
        JOIN (SELECT postcode, borough FROM {table_name(lake, LOOKUP_VIEW)}) USING (postcode)""",
    )


def serve_features(lake: Lake) -> None:
    """Register the features mart as a view over its files that excludes unfinished loads."""
    mart = lake.features
    files_table = table_name(lake, f"{FEATURES_MART}_files")
    unfinished_ids = ", ".join(map(literal, mart.unfinished_loads()))
    where_clause = f"WHERE load_id NOT IN ({unfinished_ids})" if unfinished_ids else ""
    create_database(lake)
    register_table(mart.files, files_table)
    _create_view(
        lake,
        FEATURES_MART,
        f"SELECT {', '.join(mart.schema.names)} FROM {files_table} {where_clause}",
    )


def serve_stations(lake: Lake) -> None:
    """Register the stations mart as a catalog table."""
    create_database(lake)
    register_table(lake.stations, table_name(lake, STATIONS_MART))


def _create_view(lake: Lake, view: str, query: str) -> None:
    lake.spark.sql(f"CREATE OR REPLACE VIEW {table_name(lake, view)} AS {query}")
