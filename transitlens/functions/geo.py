"""WGS84 degrees to British National Grid metres, as native Spark columns.

The method is the one published by Ordnance Survey in *A Guide to Coordinate
Systems in Great Britain*: geodetic to Cartesian on the WGS84 ellipsoid, a
seven-parameter Helmert shift to OSGB36, back to geodetic on the Airy 1830
ellipsoid, then the transverse Mercator projection of the National Grid. The
Helmert step is good to a few metres, within the 5 m the jobs need.

Each intermediate is its own named column so the optimizer keeps the stages
apart instead of inlining a huge expression tree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ellipsoids (semi-major and semi-minor axes, metres).
WGS84_A, WGS84_B = 6378137.0, 6356752.3142
AIRY_A, AIRY_B = 6377563.396, 6356256.909

# WGS84 -> OSGB36 Helmert parameters: translation in metres, scale in parts
# per million, rotations in arc seconds (position-vector convention).
HELMERT_T = (-446.448, 125.157, -542.060)
HELMERT_SCALE_PPM = 20.4894
HELMERT_R_ARCSEC = (-0.1502, -0.2470, -0.8421)

# National Grid projection: central scale factor, true origin 49N 2W, and
# false easting and northing in metres.
GRID_F0 = 0.9996012717
GRID_LAT0, GRID_LON0 = 49.0, -2.0
GRID_E0, GRID_N0 = 400000.0, -100000.0

LATITUDE_ITERATIONS = 3


def _e2(a: float, b: float) -> float:
    return 1.0 - (b * b) / (a * a)


def project_to_grid(df: DataFrame, lat: str, lon: str,
                    easting: str = "easting", northing: str = "northing") -> DataFrame:
    """Add ``easting`` and ``northing`` for degree columns ``lat``, ``lon``.

    NULL or NaN input gives NULL output. Other columns pass through unchanged.
    """
    tmp = "__bng_"

    def c(name: str) -> Column:
        return F.col(tmp + name)

    e2w = _e2(WGS84_A, WGS84_B)
    e2a = _e2(AIRY_A, AIRY_B)
    sec = math.pi / (180.0 * 3600.0)
    rx, ry, rz = (r * sec for r in HELMERT_R_ARCSEC)
    s = HELMERT_SCALE_PPM * 1e-6
    tx, ty, tz = HELMERT_T

    valid = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    out = df.withColumns({
        tmp + "phi": F.when(valid, F.radians(F.col(lat))),
        tmp + "lam": F.when(valid, F.radians(F.col(lon))),
    })
    # Geodetic to Cartesian on WGS84 at zero height.
    out = out.withColumn(tmp + "nu", F.lit(WGS84_A) / F.sqrt(1 - e2w * F.pow(F.sin(c("phi")), 2)))
    out = out.withColumns({
        tmp + "x": c("nu") * F.cos(c("phi")) * F.cos(c("lam")),
        tmp + "y": c("nu") * F.cos(c("phi")) * F.sin(c("lam")),
        tmp + "z": (1 - e2w) * c("nu") * F.sin(c("phi")),
    })
    # Helmert shift.
    out = out.withColumns({
        tmp + "x2": tx + (1 + s) * c("x") - rz * c("y") + ry * c("z"),
        tmp + "y2": ty + rz * c("x") + (1 + s) * c("y") - rx * c("z"),
        tmp + "z2": tz - ry * c("x") + rx * c("y") + (1 + s) * c("z"),
    })
    # Cartesian to geodetic on Airy 1830, iterating the latitude.
    out = out.withColumns({
        tmp + "p": F.sqrt(c("x2") * c("x2") + c("y2") * c("y2")),
        tmp + "lam2": F.atan2(c("y2"), c("x2")),
    })
    out = out.withColumn(tmp + "phi2", F.atan2(c("z2"), c("p") * (1 - e2a)))
    for _ in range(LATITUDE_ITERATIONS):
        out = out.withColumn(tmp + "nu2", F.lit(AIRY_A) / F.sqrt(1 - e2a * F.pow(F.sin(c("phi2")), 2)))
        out = out.withColumn(tmp + "phi2", F.atan2(c("z2") + e2a * c("nu2") * F.sin(c("phi2")), c("p")))
    out = tm_columns(out, tmp + "phi2", tmp + "lam2", easting, northing)
    return out.drop(*[name for name in out.columns if name.startswith(tmp)])


def tm_columns(df: DataFrame, phi: str, lam: str, easting: str, northing: str) -> DataFrame:
    """Transverse Mercator on Airy 1830 from radian columns (OSGB36) to grid metres."""
    tmp = "__tm_"

    def c(name: str) -> Column:
        return F.col(tmp + name)

    a, b, f0 = AIRY_A, AIRY_B, GRID_F0
    e2 = _e2(a, b)
    n = (a - b) / (a + b)
    phi0, lam0 = math.radians(GRID_LAT0), math.radians(GRID_LON0)

    out = df.withColumns({
        tmp + "sin": F.sin(F.col(phi)),
        tmp + "cos": F.cos(F.col(phi)),
        tmp + "tan": F.tan(F.col(phi)),
        tmp + "dphi": F.col(phi) - phi0,
        tmp + "sphi": F.col(phi) + phi0,
        tmp + "dl": F.col(lam) - lam0,
    })
    out = out.withColumn(tmp + "w", 1 - e2 * c("sin") * c("sin"))
    out = out.withColumns({
        tmp + "nu": a * f0 / F.sqrt(c("w")),
        tmp + "rho": a * f0 * (1 - e2) / F.pow(c("w"), 1.5),
    })
    out = out.withColumn(tmp + "eta2", c("nu") / c("rho") - 1)
    out = out.withColumn(
        tmp + "m",
        b * f0 * (
            (1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * c("dphi")
            - (3 * n + 3 * n ** 2 + 21.0 / 8 * n ** 3) * F.sin(c("dphi")) * F.cos(c("sphi"))
            + (15.0 / 8 * n ** 2 + 15.0 / 8 * n ** 3) * F.sin(2 * c("dphi")) * F.cos(2 * c("sphi"))
            - 35.0 / 24 * n ** 3 * F.sin(3 * c("dphi")) * F.cos(3 * c("sphi"))
        ),
    )
    t2 = c("tan") * c("tan")
    t4 = t2 * t2
    cos3 = F.pow(c("cos"), 3)
    cos5 = F.pow(c("cos"), 5)
    out = out.withColumns({
        tmp + "i": c("m") + GRID_N0,
        tmp + "ii": c("nu") / 2 * c("sin") * c("cos"),
        tmp + "iii": c("nu") / 24 * c("sin") * cos3 * (5 - t2 + 9 * c("eta2")),
        tmp + "iiia": c("nu") / 720 * c("sin") * cos5 * (61 - 58 * t2 + t4),
        tmp + "iv": c("nu") * c("cos"),
        tmp + "v": c("nu") / 6 * cos3 * (c("nu") / c("rho") - t2),
        tmp + "vi": c("nu") / 120 * cos5 * (5 - 18 * t2 + t4 + 14 * c("eta2") - 58 * t2 * c("eta2")),
    })
    dl = c("dl")
    out = out.withColumns({
        northing: c("i") + c("ii") * F.pow(dl, 2) + c("iii") * F.pow(dl, 4) + c("iiia") * F.pow(dl, 6),
        easting: GRID_E0 + c("iv") * dl + c("v") * F.pow(dl, 3) + c("vi") * F.pow(dl, 5),
    })
    return out.drop(*[name for name in out.columns if name.startswith(tmp)])


def planar_distance(x1: Column | str, y1: Column | str, x2: Column | str, y2: Column | str) -> Column:
    """Straight-line distance in grid metres (not great-circle)."""
    def col(v):
        return F.col(v) if isinstance(v, str) else v
    dx = col(x2) - col(x1)
    dy = col(y2) - col(y1)
    return F.sqrt(dx * dx + dy * dy)
