"""Common table expressions (CTEs) shared by the DuckDB versions of the queries.

Each source table has ``typed_<table>``, ``distinct_<table>`` (typed, exact duplicate raw rows removed),
``merged_<table>`` (typed, one row per declared key) and ``repeated_<table>`` (its duplicate keys).
``all_columns``, ``all_cells`` and ``foreign_keys`` span all tables. The remaining views define
transformations shared by several queries.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from textwrap import dedent

from cupel.marketplace import MARKETPLACE, ORDERS
from cupel.specs import ForeignKey, TableSpec

_FORMATS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    "timestamp": r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?)?",
}


def typed(column: str, data_type: str) -> str:
    """Return SQL that casts a string column to ``data_type``, yielding null for invalid values."""
    if data_type == "string":
        return column
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(13))"
    return f"CASE WHEN regexp_full_match({text}, '{_FORMATS[data_type]}') THEN TRY_CAST({text} AS {data_type}) END"


def typed_columns(spec: TableSpec) -> str:
    return ", ".join(
        f"{typed(name, dtype)} AS {name}" for name, dtype in spec.columns.items()
    )


def unreadable(spec: TableSpec) -> str:
    """Return a SQL predicate matching raw rows with a non-null value that fails its type cast."""
    return " OR ".join(
        f"({name} IS NOT NULL AND {typed(name, dtype)} IS NULL)"
        for name, dtype in spec.types.items()
    )


def distance_km(a: str, b: str) -> str:
    """Return SQL for the haversine distance between the ``lat, lng`` columns of two table aliases."""
    lat_term, lng_term = (
        f"pow(sin(radians({a}.{axis} - {b}.{axis}) / 2), 2)" for axis in ("lat", "lng")
    )
    return f"2 * 6371 * asin(sqrt({lat_term} + cos(radians({a}.lat)) * cos(radians({b}.lat)) * {lng_term}))"


def union(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def _table_views(spec: TableSpec) -> dict[str, str]:
    merged_columns = ", ".join(
        name if name in spec.key else f"min({name}) AS {name}" for name in spec.columns
    )
    key = ", ".join(spec.key)
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in spec.key)
    return {
        f"typed_{spec.name}": f"SELECT {typed_columns(spec)} FROM raw_{spec.name}",
        f"distinct_{spec.name}": f"SELECT {typed_columns(spec)} FROM (SELECT DISTINCT * FROM raw_{spec.name})",
        f"merged_{spec.name}": f"SELECT {merged_columns} FROM typed_{spec.name} WHERE {key_not_null} GROUP BY ALL",
        f"repeated_{spec.name}": f"""
            SELECT {key}, count(*) AS n_rows, count(DISTINCT r) AS n_variants,
                   if(n_variants = 1, 'exact', 'conflicting') AS kind
            FROM raw_{spec.name} r WHERE {key_not_null} GROUP BY {key} HAVING n_rows > 1
        """,
    }


def _foreign_key(relation: ForeignKey) -> str:
    """Return SQL with one row per child key, plus a zero-count row so an empty child table still forms a group."""
    parent_keys = (
        f"FROM raw_{relation.parent} WHERE {relation.parent_column} IS NOT NULL"
    )
    return f"""
        SELECT '{relation.child}' AS child_table, '{relation.column}' AS child_column,
               '{relation.parent}' AS parent_table, key_value, n_rows,
               key_value IS NULL OR key_value NOT IN (SELECT {relation.parent_column} {parent_keys}) AS is_missing,
               coalesce(lower(trim(key_value, ' ')) IN (
                   SELECT lower(trim({relation.parent_column}, ' ')) {parent_keys}), false) AS repairable
        FROM (SELECT {relation.column} AS key_value, count(*) AS n_rows FROM raw_{relation.child} GROUP BY 1)
        UNION ALL
        SELECT '{relation.child}', '{relation.column}', '{relation.parent}', NULL, 0, false, false
    """


_EVERY_COLUMN = [
    (spec.name, name, position, dtype)
    for spec in MARKETPLACE.tables
    for position, (name, dtype) in enumerate(spec.columns.items(), start=1)
]

# Listed in dependency order: a view may only reference earlier views.
_VIEWS = {
    **{
        name: sql
        for spec in MARKETPLACE.tables
        for name, sql in _table_views(spec).items()
    },
    "all_columns": union(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type,"
        f" count(*) AS n_rows FROM raw_{table}"
        for table, name, position, dtype in _EVERY_COLUMN
    ),
    "all_cells": union(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS data_type, {name} AS value,"
        f" {typed(name, dtype)} IS NOT NULL AS is_readable,"
        f" CAST({typed(name, dtype) if dtype in ('int', 'double') else 'NULL'} AS double) AS number FROM raw_{table}"
        for table, name, _, dtype in _EVERY_COLUMN
    ),
    "foreign_keys": union(map(_foreign_key, MARKETPLACE.relations)),
    "typed_updates": f"SELECT {typed_columns(ORDERS)}, update_id, extracted_at FROM raw_order_updates",
    "newest_updates": """
        SELECT *, count(*) OVER (PARTITION BY order_id) AS n_updates FROM raw_order_updates WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC, update_id DESC) = 1
    """,
    "possible_points": """
        SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
        FROM typed_geolocation WHERE zip IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    """,
    "zip_positions": "SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM possible_points GROUP BY zip",
    "collapsed_zips": """
        SELECT means.* EXCLUDE (n_points), geolocation_city, geolocation_state, n_points
        FROM (SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
                     avg(geolocation_lng) AS geolocation_lng, count(*) AS n_points
              FROM typed_geolocation GROUP BY 1) means
        JOIN (SELECT geolocation_zip_code_prefix AS zip, geolocation_city, geolocation_state
              FROM typed_geolocation GROUP BY 1, 2, 3
              QUALIFY row_number() OVER (
                  PARTITION BY zip
                  ORDER BY count(*) DESC, geolocation_city NULLS FIRST, geolocation_state NULLS FIRST) = 1) modes
          ON zip IS NOT DISTINCT FROM geolocation_zip_code_prefix
    """,
    "translated_products": """
        SELECT * FROM typed_products LEFT JOIN raw_category_translation USING (product_category_name)
    """,
    "silver_sizes": """
        SELECT DISTINCT table_name, n_rows AS bronze_rows, CASE table_name
            WHEN 'products' THEN (
                SELECT count(*) FROM raw_products p
                LEFT JOIN raw_category_translation t ON nullif(p.product_category_name, '') = t.product_category_name)
            WHEN 'order_reviews' THEN (
                SELECT count(*) FROM raw_order_reviews HAVING count(*) = count(DISTINCT (review_id, order_id)))
            WHEN 'geolocation' THEN (
                SELECT count(*) FROM collapsed_zips HAVING count(*) = count(geolocation_zip_code_prefix))
            ELSE n_rows END AS silver_rows
        FROM all_columns
    """,
}


def with_views(select: str) -> str:
    """Prepend the CTEs that ``select`` depends on, so the statement needs only the extract's tables."""
    ctes: list[str] = []
    referenced_names = set(re.findall(r"\w+", select))
    for name, sql in reversed(_VIEWS.items()):
        if name in referenced_names:
            ctes.insert(0, f"{name} AS ({sql})")
            referenced_names.update(re.findall(r"\w+", sql))
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({dedent(select)})"
