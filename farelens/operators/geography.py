"""Catalog geography: coordinates, distances, geocoding and repairs.

The catalog holds one row per destination code, so every geodesic distance
is computed once per catalog row and joined onto offers, never per offer.
Lookups are by code only: city names differ between the catalog and the
pages and are never used to find a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import geo, text

# Route distances as DuckDB SQL, for checking: Vincenty's iteration as a recursive CTE.
ROUTE_DISTANCE_SQL = """
WITH RECURSIVE p AS (
  SELECT destination, lat, lon,
         radians(lon - (-0.57918)) AS big_l,
         atan((1 - 1/298.257223563) * tan(radians(44.837789))) AS u1,
         atan((1 - 1/298.257223563) * tan(radians(lat))) AS u2
  FROM destinations
), it AS (
  SELECT destination, big_l, u1, u2, big_l AS lam, 0 AS i, false AS done,
         0.0::DOUBLE AS ss, 0.0::DOUBLE AS cs, 0.0::DOUBLE AS sg, 0.0::DOUBLE AS c2a, 0.0::DOUBLE AS c2m
  FROM p WHERE lat IS NOT NULL AND lon IS NOT NULL
  UNION ALL
  SELECT destination, big_l, u1, u2,
         CASE WHEN ss_n = 0 THEN lam ELSE big_l + (1 - c) * (1/298.257223563) * sa * (sg_n + c * ss_n * (c2m_n + c * cs_n * (-1 + 2 * c2m_n * c2m_n))) END,
         i + 1,
         ss_n = 0 OR abs(big_l + (1 - c) * (1/298.257223563) * sa * (sg_n + c * ss_n * (c2m_n + c * cs_n * (-1 + 2 * c2m_n * c2m_n))) - lam) < 1e-12,
         ss_n, cs_n, sg_n, CASE WHEN ss_n = 0 THEN 0 ELSE c2a_n END, CASE WHEN ss_n = 0 THEN 0 ELSE c2m_n END
  FROM (
    SELECT *, (1/298.257223563) / 16 * c2a_n * (4 + (1/298.257223563) * (4 - 3 * c2a_n)) AS c
    FROM (
      SELECT *, CASE WHEN c2a_n = 0 THEN 0 ELSE cs_n - 2 * sin(u1) * sin(u2) / c2a_n END AS c2m_n
      FROM (
        SELECT *, 1 - sa * sa AS c2a_n
        FROM (
          SELECT *, CASE WHEN ss_n = 0 THEN 0 ELSE cos(u1) * cos(u2) * sin(lam) / ss_n END AS sa,
                 atan2(ss_n, cs_n) AS sg_n
          FROM (
            SELECT destination, big_l, u1, u2, lam, i, done,
                   sqrt(power(cos(u2) * sin(lam), 2) + power(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)) AS ss_n,
                   sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cs_n
            FROM it WHERE NOT done AND i < 200
          )
        )
      )
    )
  )
), fin AS (
  SELECT destination, ss, cs, sg, c2a, c2m,
         c2a * (6378137.0 * 6378137.0 - power((1 - 1/298.257223563) * 6378137.0, 2)) / power((1 - 1/298.257223563) * 6378137.0, 2) AS usq
  FROM it WHERE done
), dist AS (
  SELECT destination,
         round((1 - 1/298.257223563) * 6378137.0 * (1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))))
           * (sg - (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) * ss * (c2m + (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) / 4
              * (cs * (-1 + 2 * c2m * c2m) - (usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))) / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))) / 1000.0, 2) AS distance_km
  FROM fin
)
SELECT d.destination, dist.distance_km FROM destinations d LEFT JOIN dist USING (destination)
"""


def catalog_places(destinations: DataFrame, origin_lat: float = geo.ORIGIN_LAT,
                   origin_lon: float = geo.ORIGIN_LON) -> DataFrame:
    """Catalog rows with ``lat, lon`` text and the distance from the origin."""
    places = destinations.select("destination", "country", "lat", "lon",
                                 geo.format_coordinates("lat", "lon").alias("coordinates"))
    return geo.with_distance_km(places, "lat", "lon", "distance_km", origin_lat, origin_lon)


def route_distance(destinations: DataFrame) -> DataFrame:
    """Geodesic km from the origin to every catalog destination."""
    return catalog_places(destinations).select("destination", "distance_km")


def coordinates_text(destinations: DataFrame, origin_code: str = geo.ORIGIN_CODE,
                     origin_lat: float = geo.ORIGIN_LAT, origin_lon: float = geo.ORIGIN_LON) -> DataFrame:
    """Coordinates text of every catalog place and of the origin, read back."""
    spark = destinations.sparkSession
    origin = spark.createDataFrame([(origin_code, origin_lat, origin_lon)], "destination string, lat double, lon double")
    places = destinations.select("destination", "lat", "lon").unionByName(origin)
    coords = geo.format_coordinates("lat", "lon")
    lat_back, lon_back = geo.parse_coordinates(coords)
    return places.select("destination", coords.alias("coordinates"),
                         lat_back.alias("lat_back"), lon_back.alias("lon_back"))


def geocode_snapshots(snapshots: DataFrame, destinations: DataFrame) -> DataFrame:
    """Country and coordinates of each snapshot's destination, by exact code."""
    snaps = snapshots.select("source_folder", "source_file",
                             text.missing_to_null("destination").alias("destination"))
    catalog = destinations.select(F.col("destination").alias("_code"), "country", "lat", "lon")
    joined = snaps.join(catalog, snaps["destination"] == catalog["_code"], "left")
    return joined.select("source_folder", "source_file", "destination", "country", "lat", "lon")


def refresh_geography(offers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Recompute destination coordinates and distance of offers from the catalog.

    Unknown codes get NULL coordinates and distance.  Columns keep their order.
    """
    places = catalog_places(destinations).select(
        F.col("destination").alias("_code"), F.col("coordinates").alias("_coords"), F.col("distance_km").alias("_km"))
    joined = offers.join(places, offers["destination"] == places["_code"], "left")
    cols = []
    for c in offers.columns:
        if c == "destination_coordinates":
            cols.append(F.col("_coords").alias(c))
        elif c == "distance_km":
            cols.append(F.col("_km").alias(c))
        else:
            cols.append(offers[c])
    return joined.select(*cols)


def repair_geography(offers: DataFrame, destinations: DataFrame) -> DataFrame:
    """Destinations whose stored coordinates are stale, with the fresh values.

    A row is corrected when its stored coordinates text differs, NULL-safe,
    from the catalog text.  One row per destination with at least one
    correction: the rows corrected, the fresh coordinates and distance.
    """
    places = catalog_places(destinations).select(
        F.col("destination").alias("_code"), F.col("coordinates").alias("new_coordinates"),
        F.col("distance_km").alias("new_distance_km"))
    # count stored texts per destination first, so only distinct pairs meet the catalog
    stored = (offers.where(F.col("destination").isNotNull())
              .groupBy("destination", "destination_coordinates").agg(F.count(F.lit(1)).alias("_n")))
    joined = stored.join(places, stored["destination"] == places["_code"], "left")
    stale = joined.where(~F.col("destination_coordinates").eqNullSafe(F.col("new_coordinates")))
    return (stale.groupBy("destination")
            .agg(F.sum("_n").alias("rows_corrected"),
                 F.first("new_coordinates").alias("new_coordinates"),
                 F.first("new_distance_km").alias("new_distance_km")))
