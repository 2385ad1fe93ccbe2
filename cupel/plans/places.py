"""Address processing: zip code geocoding, city and state lookups, and address validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import pushdown_barrier
from cupel.functions.geo import great_circle_km, is_valid_coordinate
from cupel.functions.text import lower_trim
from cupel.marketplace import ADDRESS_COLUMNS
from cupel.operators.clustering import cluster_positions
from cupel.operators.collapse import group_mean, group_mode
from cupel.operators.gates import require_key_count
from cupel.operators.joins import nearest_key, salted_join, skew_safe_join
from cupel.operators.spelling import canonical_spellings
from cupel.operators.stacking import union_reports
from cupel.runtime import materialize, union_all
from cupel.sources.tables import GOLD, SILVER, Lakehouse
from cupel.sources.text_tables import TextTables


def addresses(tables: TextTables, table_name: str) -> DataFrame:
    """Return a typed table with its address columns renamed to ``zip, city, state``."""
    return tables.typed(table_name).withColumnsRenamed(
        dict(zip(ADDRESS_COLUMNS[table_name], ("zip", "city", "state")))
    )


def points(tables: TextTables) -> DataFrame:
    """Return ``zip, lat, lng`` for every geolocation record."""
    columns = pushdown_barrier(["zip", "geolocation_lat", "geolocation_lng"])
    return addresses(tables, "geolocation").select(columns).toDF("zip", "lat", "lng")


def possible_points(tables: TextTables) -> DataFrame:
    """Return the points with a non-null zip and valid coordinates."""
    return points(tables).filter(
        F.col("zip").isNotNull() & is_valid_coordinate(F.col("lat"), F.col("lng"))
    )


def zip_positions(tables: TextTables) -> DataFrame:
    """Return the centroid (``zip, lat, lng``) of each zip's valid points, materialized as callers read it twice."""
    return materialize(group_mean(possible_points(tables), ["zip"], ["lat", "lng"]))


def store_zip_labels(lake: Lakehouse, tables: TextTables, table_name: str) -> int:
    """Write a table's most frequent city and state per zip and return the row count. Fails if a zip would be lost."""
    zip_modes = materialize(
        group_mode(addresses(tables, table_name), ["zip"], ["city", "state"])
    )
    labels = require_key_count(zip_modes, zip_modes.dropna(subset="zip"), ["zip"])
    return lake.replace(SILVER, f"{table_name}_zip_labels", labels)


def geocode(df: DataFrame, centroids: DataFrame, max_zip_diff: int = 500) -> DataFrame:
    """Add ``matched_zip, method, lat, lng`` to rows with a ``zip``.

    Numerically close zips are usually geographically close, so an unknown zip falls back to the nearest known
    one within ``max_zip_diff``.
    """
    matches = nearest_key(df, centroids, "zip", max_zip_diff).withColumnRenamed(
        "nearest", "matched_zip"
    )
    zip_lookup = materialize(
        matches.join(centroids.withColumnRenamed("zip", "matched_zip"), "matched_zip")
    )
    matched_zip = F.col("matched_zip")
    method = (
        F.when(matched_zip.isNull(), "none")
        .when(matched_zip == F.col("zip"), "exact")
        .otherwise("nearest")
    )
    return salted_join(df, zip_lookup, ["zip"]).select(
        *df.columns, matched_zip, method.alias("method"), "lat", "lng"
    )


def with_shipping_distance(items: DataFrame, tables: TextTables) -> DataFrame:
    """Add ``distance_km`` between the seller's and customer's zips to each item, or null if either is unknown."""
    centroids = zip_positions(tables)

    def get_coordinates(table_name: str, role: str) -> DataFrame:
        zips = tables.merged(table_name).select(
            f"{role}_id", F.col(ADDRESS_COLUMNS[table_name][0]).alias("zip")
        )
        coordinates = F.struct("lat", "lng").alias(f"_{role}")
        return skew_safe_join(zips, centroids, ["zip"], "inner").select(
            f"{role}_id", coordinates
        )

    orders = tables.merged("orders").select("order_id", "customer_id")
    destinations = skew_safe_join(
        orders, get_coordinates("customers", "customer"), ["customer_id"], "inner"
    )
    raw_items = tables.text("order_items")
    enriched_df = salted_join(
        items, destinations.drop("customer_id"), ["order_id"], source=raw_items
    )
    enriched_df = salted_join(
        enriched_df,
        get_coordinates("sellers", "seller"),
        ["seller_id"],
        source=raw_items,
    )
    coordinate_cols = [
        F.col(f"_{role}.{axis}")
        for role in ("seller", "customer")
        for axis in ("lat", "lng")
    ]
    return enriched_df.select(
        *items.columns, great_circle_km(*coordinate_cols).alias("distance_km")
    )


def address_agreement(tables: TextTables) -> DataFrame:
    """Validate addresses against the most frequent city and state for their zip.

    Returns ``table_name, outcome, n_rows, n_zips``.
    """

    def normalize_addresses(table_name: str) -> DataFrame:
        df = addresses(tables, table_name).withColumns(
            {name: lower_trim(F.col(name)) for name in ("city", "state")}
        )
        return df.select(pushdown_barrier(["zip", "city", "state"]))

    zip_modes = group_mode(
        normalize_addresses("geolocation").dropna(), ["zip"], ["city", "state"]
    )
    labels = zip_modes.toDF("zip", "usual_city", "usual_state")
    source_addresses = union_reports(
        {name: normalize_addresses(name) for name in ("customers", "sellers")}
    )
    outcome = (
        F.when(F.col("zip").isNull(), "no_zip")
        .when(F.col("usual_city").isNull(), "unknown_zip")
        .when(F.col("city").isNull() | F.col("state").isNull(), "incomplete")
        .when(F.col("state") != F.col("usual_state"), "other_state")
        .when(F.col("city") != F.col("usual_city"), "other_city")
        .otherwise("agrees")
    )
    joined_df = skew_safe_join(
        source_addresses.groupBy(*source_addresses.columns).count(), labels, ["zip"]
    )
    return joined_df.groupBy("table_name", outcome.alias("outcome")).agg(
        F.sum("count").alias("n_rows"), F.count_distinct("zip").alias("n_zips")
    )


def city_spellings(tables: TextTables) -> DataFrame:
    """Return ``state, city, city_key, n_rows, standard_city`` for every city spelling across the address tables."""
    cities = union_all(
        addresses(tables, name).select("state", "city") for name in ADDRESS_COLUMNS
    )
    spellings = canonical_spellings(cities, "state", "city")
    return spellings.selectExpr(
        "state", "city", "folded AS city_key", "n_rows", "standard AS standard_city"
    )


def build_delivery_zones(
    lake: Lakehouse, tables: TextTables, n_zones: int = 12
) -> DataFrame:
    """Cluster zips into compact zones, weighted by customer count. Write the centroids and return the assignments."""
    weights = (
        addresses(tables, "customers")
        .groupBy("zip")
        .agg(F.count("*").alias("n_customers"))
    )
    zip_zones = cluster_positions(
        materialize(zip_positions(tables).join(weights, "zip")), "n_customers", n_zones
    )
    centroids = zip_zones.groupBy("zone", "zone_lat", "zone_lng").agg(
        F.sum("n_customers").alias("n_customers")
    )
    lake.replace(GOLD, "delivery_zone_centres", centroids)
    return zip_zones
