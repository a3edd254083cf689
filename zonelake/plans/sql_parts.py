"""Shared pieces of the DuckDB statements of expected results that the tests compare the jobs with.

Each statement reads the raw tables as views named ``store_orders``,
``zip_income``, ``shop_pages``, ``zip_centroids`` and ``landing_files``, and
states a result directly (brute force where the job is clever), so the two
can be checked against each other.
"""

from __future__ import annotations


def zip5_sql(expr: str) -> str:
    """DuckDB form of the five-digit ZIP key."""
    text = f"trim(CAST({expr} AS VARCHAR))"
    return (f"coalesce(lpad(nullif(regexp_extract({text}, '^([0-9]{{3,5}})(-[0-9]{{4}}|[.]0)?$', 1), ''), 5, '0'), "
            f"{text})")


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 3958.7613 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
            f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


LATEST_INCOME = """latest_income AS (
  SELECT * FROM zip_income WHERE snapshot_date = (SELECT max(snapshot_date) FROM zip_income))"""

CLEAN_ORDERS = """clean_orders AS (
  SELECT min(row_id) AS row_id, order_id, order_date, ship_date, ship_mode, customer_id, segment,
         country_region, city, state, postal_code AS zipcode, region, sub_region, product_id, category,
         sub_category, product_name, sales, quantity, discount, profit
  FROM store_orders
  WHERE country_region = 'United States of America'
  GROUP BY order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country_region,
           city, state, postal_code, region, sub_region, product_id, category, sub_category, product_name,
           sales, quantity, discount, profit
  HAVING postal_code IS NOT NULL AND sub_region IS NOT NULL)"""

LOCATED = """latest_features AS (
  SELECT page_id, unnest(features) AS f FROM shop_pages
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM shop_pages)),
located AS (
  SELECT page_id,
         degrees(pi() / 2 - 2 * atan(exp(-f.geometry.y / 6378137))) AS latitude,
         degrees(f.geometry.x / 6378137) AS longitude,
         f.attributes.shop AS shop, f.attributes.name AS name, f.attributes.objectid AS "index",
         f.attributes.addr_postcode AS postcode
  FROM latest_features),
shop_points AS (
  SELECT latitude, longitude, shop, name, "index", postcode FROM located
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND shop IS NOT NULL AND name IS NOT NULL
    AND "index" IS NOT NULL)"""

CLEAN_SHOPS = LOCATED + """,
lookup AS (
  SELECT p.latitude, p.longitude, z.zipcode, """ + haversine_sql("p.latitude", "p.longitude", "z.lat", "z.lon") + """ AS miles
  FROM (SELECT DISTINCT latitude, longitude FROM shop_points WHERE postcode IS NULL) p CROSS JOIN zip_centroids z),
best AS (
  SELECT latitude, longitude, zipcode FROM lookup WHERE miles <= 25
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY miles, zipcode) = 1),
clean_shops AS (
  SELECT s.latitude, s.longitude, s.shop, s.name, s."index", coalesce(s.postcode, b.zipcode) AS zipcode
  FROM shop_points s LEFT JOIN best b
    ON s.postcode IS NULL AND s.latitude = b.latitude AND s.longitude = b.longitude
  WHERE coalesce(s.postcode, b.zipcode) IS NOT NULL)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)
