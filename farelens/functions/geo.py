"""Coordinates as text and geodesic distances, as native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bordeaux, the origin of every search.
ORIGIN_CODE = "BOD"
ORIGIN_LAT = 44.837789
ORIGIN_LON = -0.57918

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

VINCENTY_MAX_ITERATIONS = 200
VINCENTY_TOLERANCE = 1e-12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text(x) -> Column:
    """The shortest plain decimal that reads back as the same double.

    Spark writes a double with the shortest round-trip digits but switches to
    an exponent for very small or large magnitudes; those go through a
    decimal cast so the text never carries an exponent.
    """
    x = _col(x)
    s = x.cast("string")
    plain = F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    return F.when(s.contains("E"), plain).otherwise(s)


def format_coordinates(lat, lon) -> Column:
    """``lat, lon`` text; NULL when either is unknown."""
    lat, lon = _col(lat), _col(lon)
    return F.when(lat.isNotNull() & lon.isNotNull(),
                  F.concat(decimal_text(lat), F.lit(", "), decimal_text(lon)))


def parse_coordinates(text) -> tuple[Column, Column]:
    """Latitude and longitude read back from ``lat, lon`` text."""
    parts = F.split(_col(text), ",", -1)
    ok = F.size(parts) == 2
    lat = F.when(ok, F.trim(F.get(parts, 0)).try_cast("double"))
    lon = F.when(ok, F.trim(F.get(parts, 1)).try_cast("double"))
    return lat, lon


def _vincenty_loop(big_l: Column, sin_u1: Column, cos_u1: Column, sin_u2: Column, cos_u2: Column) -> Column:
    """The converged state of Vincenty's iteration as one struct column.

    Inputs are the longitude difference and the sines and cosines of the
    reduced latitudes, given as columns so the loop body stays small.
    """
    f = WGS84_F

    def step(acc, _i):
        lam = acc["lam"]
        sin_lam, cos_lam = F.sin(lam), F.cos(lam)
        sin_sigma = F.sqrt((cos_u2 * sin_lam) ** 2 + (cos_u1 * sin_u2 - sin_u1 * cos_u2 * cos_lam) ** 2)
        cos_sigma = sin_u1 * sin_u2 + cos_u1 * cos_u2 * cos_lam
        sigma = F.atan2(sin_sigma, cos_sigma)
        sin_alpha = F.try_divide(cos_u1 * cos_u2 * sin_lam, sin_sigma)
        cos2_alpha = 1 - sin_alpha * sin_alpha
        cos_2sm = F.coalesce(cos_sigma - F.try_divide(2 * sin_u1 * sin_u2, F.nullif(cos2_alpha, F.lit(0.0))),
                             F.lit(0.0))
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        new_lam = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)))
        coincident = sin_sigma == 0
        updated = F.struct(
            F.when(coincident, lam).otherwise(new_lam).alias("lam"),
            sin_sigma.alias("sin_sigma"), cos_sigma.alias("cos_sigma"), sigma.alias("sigma"),
            F.when(coincident, F.lit(0.0)).otherwise(cos2_alpha).alias("cos2_alpha"),
            F.when(coincident, F.lit(0.0)).otherwise(cos_2sm).alias("cos_2sm"),
            (coincident | (F.abs(new_lam - lam) < VINCENTY_TOLERANCE)).alias("done"),
        )
        return F.when(acc["done"], acc).otherwise(updated)

    zero = F.lit(0.0)
    start = F.struct(big_l.alias("lam"), zero.alias("sin_sigma"), zero.alias("cos_sigma"), zero.alias("sigma"),
                     zero.alias("cos2_alpha"), zero.alias("cos_2sm"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(VINCENTY_MAX_ITERATIONS)), start, step)


def with_distance_km(df: DataFrame, lat: str, lon: str, out: str = "distance_km",
                     origin_lat: float = ORIGIN_LAT, origin_lon: float = ORIGIN_LON) -> DataFrame:
    """Add the WGS-84 geodesic km from the origin to (lat, lon), to 2 decimals.

    Vincenty's inverse formula: the longitude difference on the auxiliary
    sphere is iterated with a higher-order ``aggregate`` until it moves less
    than the tolerance.  The loop result is projected once and the closing
    series read from it in later projections, so the loop runs once per row.
    Equal points give 0, NULL inputs NULL, and a pair that does not converge
    (nearly antipodal points) NULL.
    """
    a, b, f = WGS84_A, WGS84_B, WGS84_F
    cols = df.columns
    u1 = math.atan((1 - f) * math.tan(math.radians(origin_lat)))
    u2 = F.atan((1 - f) * F.tan(F.radians(lat)))
    staged = df.withColumns({"_l": F.radians(F.col(lon) - origin_lon), "_su2": F.sin(u2), "_cu2": F.cos(u2)})
    loop = _vincenty_loop(F.col("_l"), F.lit(math.sin(u1)), F.lit(math.cos(u1)), F.col("_su2"), F.col("_cu2"))
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    staged = staged.withColumn("_v", F.when(known, loop))
    staged = staged.withColumn("_u2", F.col("_v.cos2_alpha") * (a * a - b * b) / (b * b))
    u_sq = F.col("_u2")
    staged = staged.withColumns({
        "_A": 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq))),
        "_B": u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq))),
    })
    s_sig, c_sig, c2m, big_b = F.col("_v.sin_sigma"), F.col("_v.cos_sigma"), F.col("_v.cos_2sm"), F.col("_B")
    delta_sigma = big_b * s_sig * (c2m + big_b / 4 * (
        c_sig * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * s_sig * s_sig) * (-3 + 4 * c2m * c2m)))
    metres = b * F.col("_A") * (F.col("_v.sigma") - delta_sigma)
    km = F.when(F.col("_v.done"), F.round(metres / 1000.0, 2))
    return staged.select(*[F.col(c) for c in cols], km.alias(out))
