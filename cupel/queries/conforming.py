"""Queries that conform the data: entity deduplication, city name standardization, geocoding and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import explode_rows
from cupel.functions.sql import literal
from cupel.functions.text import lower_trim
from cupel.marketplace import CATEGORY, GEOLOCATION, ORDER_REVIEWS, PRODUCT_SIZES
from cupel.operators.collapse import collapse_to_key, group_mean, group_mode
from cupel.operators.geometric_median import geometric_medians
from cupel.operators.imputation import impute_medians
from cupel.operators.spelling import typo_clusters
from cupel.plans import entities, places, review_sources
from cupel.queries import inputs
from cupel.queries.duckdb_views import union, with_views
from cupel.runtime import materialize
from cupel.sources.tables import SILVER

_ZIPS = GEOLOCATION.collapse


def zip_mean_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean latitude and longitude per zip code, including the null group."""
    return group_mean(
        inputs.extract(spark, data_dir).typed(GEOLOCATION.name),
        [_ZIPS.key],
        _ZIPS.means,
    )


ZIP_MEAN_COORDINATES_SQL = with_views("""
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM collapsed_zips
""")


def zip_most_common_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent city and state per zip code, including the null group."""
    return group_mode(
        inputs.extract(spark, data_dir).typed(GEOLOCATION.name),
        [_ZIPS.key],
        _ZIPS.modes,
    )


ZIP_COMMONEST_CITY_SQL = with_views("""
    SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state FROM collapsed_zips
""")


def locations_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per parseable zip code, dropping the null zip codes that would fail the Silver job."""
    points = inputs.extract(spark, data_dir).typed(GEOLOCATION.name)
    return collapse_to_key(points, [_ZIPS.key], _ZIPS.means, _ZIPS.modes)


LOCATIONS_BY_ZIP_SQL = with_views("""
    SELECT * EXCLUDE (n_points) FROM collapsed_zips WHERE geolocation_zip_code_prefix IS NOT NULL
""")


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently answered review per order, so reviews can be joined without fan-out."""
    return entities.latest_reviews(inputs.extract(spark, data_dir))


LATEST_REVIEW_PER_ORDER_SQL = with_views("""
    SELECT order_id, review_id, review_score, review_answer_timestamp, count(*) OVER per_order AS n_rows
    FROM typed_order_reviews WHERE order_id IS NOT NULL WINDOW per_order AS (PARTITION BY order_id)
    QUALIFY row_number() OVER (
        per_order ORDER BY review_answer_timestamp DESC NULLS LAST, review_id NULLS LAST, review_score DESC NULLS LAST
    ) = 1
""")


def buyer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one golden record per buyer, with the most recently used address."""
    return inputs.new_lakehouse(spark).publish(
        SILVER, "buyers", entities.buyers(inputs.extract(spark, data_dir))
    )


BUYER_GOLDEN_RECORD_SQL = with_views("""
    SELECT customer_unique_id, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state,
           max(used_at) OVER buyer AS last_purchase, count(DISTINCT customer_id) OVER buyer AS n_customer_ids,
           count(DISTINCT zip) OVER buyer AS n_zips
    FROM typed_customers LEFT JOIN (
        SELECT customer_id, max(order_purchase_timestamp) AS used_at FROM typed_orders GROUP BY 1) USING (customer_id)
    WHERE customer_unique_id IS NOT NULL WINDOW buyer AS (PARTITION BY customer_unique_id)
    QUALIFY row_number() OVER (
        buyer ORDER BY zip IS NULL, used_at DESC NULLS LAST, zip, city NULLS LAST, state NULLS LAST) = 1
""")


def city_name_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a lookup from each city spelling to its most frequent case, accent or spacing variant."""
    spellings = places.city_spellings(inputs.extract(spark, data_dir))
    return inputs.new_lakehouse(spark).publish(SILVER, "city_spellings", spellings)


CITY_NAME_STANDARDIZATION_SQL = """
    SELECT state, city, trim(regexp_replace(strip_accents(lower(city)), ' +', ' ', 'g'), ' ') AS city_key,
           count(*) AS n_rows,
           first_value(city) OVER (PARTITION BY state, city_key ORDER BY count(*) DESC, city) AS standard_city
    FROM (SELECT geolocation_state AS state, geolocation_city AS city FROM raw_geolocation
          UNION ALL SELECT customer_state, customer_city FROM raw_customers
          UNION ALL SELECT seller_state, seller_city FROM raw_sellers)
    WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
"""


def city_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city names with their misspellings within each zip code, and suggest a canonical spelling per cluster."""
    points = places.addresses(inputs.extract(spark, data_dir), GEOLOCATION.name)
    clusters = typo_clusters(
        points.withColumn("spelling", lower_trim(F.col("city"))), "zip", "spelling"
    )
    return clusters.withColumnRenamed("standard", "standard_spelling")


def review_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders that share reviews, showing the extent of the many-to-many relationship."""
    return entities.linked_orders(inputs.extract(spark, data_dir))


REVIEW_ORDER_GROUPS_SQL = """
    WITH RECURSIVE filings AS (
        SELECT DISTINCT review_id, order_id FROM raw_order_reviews
        WHERE review_id IS NOT NULL AND order_id IS NOT NULL
    ), reach(origin, order_id) AS (
        SELECT order_id, order_id FROM filings
        UNION
        SELECT origin, b.order_id FROM reach JOIN filings a USING (order_id) JOIN filings b USING (review_id)
    ), grouped AS (SELECT order_id, min(origin) AS group_id FROM reach GROUP BY order_id)
    SELECT * FROM grouped JOIN (
        SELECT group_id, count(DISTINCT order_id) AS n_orders, count(DISTINCT review_id) AS n_reviews
        FROM grouped JOIN filings USING (order_id) GROUP BY group_id) USING (group_id)
"""


def customer_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer row by zip code, falling back to the numerically nearest known zip code."""
    tables = inputs.extract(spark, data_dir)
    customers = places.addresses(tables, "customers").select("customer_id", "zip")
    return places.geocode(customers, places.zip_positions(tables))


CUSTOMER_GEOCODING_SQL = with_views("""
    SELECT customer_id, customer_zip_code_prefix AS zip, m.zip AS matched_zip,
           CASE WHEN m.zip IS NULL THEN 'none' WHEN m.zip = wanted THEN 'exact' ELSE 'nearest' END AS method,
           lat, lng
    FROM typed_customers LEFT JOIN (
        SELECT * FROM (SELECT DISTINCT CAST(customer_zip_code_prefix AS bigint) AS wanted FROM typed_customers)
        JOIN zip_positions ON zip BETWEEN wanted - 500 AND wanted + 500
        QUALIFY row_number() OVER (PARTITION BY wanted ORDER BY abs(zip - wanted), zip) = 1
    ) m ON wanted = customer_zip_code_prefix
""")


def zip_geometric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median per zip code, which is robust to outliers, unlike the mean."""
    return geometric_medians(
        materialize(places.possible_points(inputs.extract(spark, data_dir))), "zip"
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zip codes that have customers into twelve compact delivery zones."""
    return places.build_delivery_zones(
        inputs.new_lakehouse(spark), inputs.extract(spark, data_dir)
    )


def product_size_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing weights and sizes with category medians, write the products, and return the imputed values."""
    imputed_df = impute_medians(
        inputs.extract(spark, data_dir).typed("products"),
        CATEGORY,
        PRODUCT_SIZES,
        "category",
    )
    products = inputs.new_lakehouse(spark).publish(
        SILVER, "products_filled", imputed_df
    )
    unpivoted_sizes = explode_rows(
        {"column_name": literal(name), "filled_value": name, "basis": f"{name}_basis"}
        for name in PRODUCT_SIZES
    )
    return products.select("product_id", unpivoted_sizes).filter(
        F.col("basis").isNotNull()
    )


PRODUCT_SIZE_IMPUTATION_SQL = with_views(
    union(
        f"""SELECT product_id, '{name}' AS column_name, coalesce(in_category, overall) AS filled_value,
                   CASE WHEN in_category IS NOT NULL THEN 'category'
                        WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END AS basis
            FROM (SELECT *, (SELECT median({name}) FROM typed_products WHERE {name} > 0) AS overall
                  FROM typed_products WHERE coalesce({name}, 0) <= 0)
            LEFT JOIN (SELECT product_category_name, median({name}) AS in_category FROM typed_products
                       WHERE {name} > 0 GROUP BY 1) USING (product_category_name)"""
        for name in PRODUCT_SIZES
    )
)


def review_sources_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the extract and monthly files into Silver, and return the latest revision per review and order."""
    lake = inputs.bronze_lakehouse(spark, data_dir, ORDER_REVIEWS)
    csv_dir = inputs.unpack_records(
        inputs.archived_csv_records(spark, data_dir),
        header=",".join(ORDER_REVIEWS.columns),
    )
    json_dir = inputs.unpack_records(inputs.archived_json_lines(spark, data_dir))
    review_sources.ingest_review_files(lake, csv_dir, json_dir, inputs.INGESTION_TIME)
    review_sources.consolidate_reviews(lake, inputs.PROCESSING_TIME)
    return lake.read(SILVER, ORDER_REVIEWS.name).select(
        *ORDER_REVIEWS.columns, "source", "n_rows"
    )
