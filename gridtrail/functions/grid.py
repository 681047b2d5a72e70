"""Hexagonal grid cells as native Spark expressions.

Points are indexed on a pointy-top hexagonal grid laid over a cylindrical
equal-area projection.  Cells have the mean area of an H3 cell at the same
resolution, so resolution numbers keep their usual meaning, but tokens are
our own: ``'{res}_{q}_{r}'`` in axial coordinates.  Everything is built from
built-in functions so it stays in the JVM and inside ``transform`` lambdas.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sphere radius in metres used by the grid and by distances.
EARTH_RADIUS_M = 6371007.18
DEFAULT_RES = 9
DEFAULT_LAT0 = 41.15


@dataclass(frozen=True)
class Grid:
    """Grid parameters: resolution and the latitude of undistorted cells."""

    res: int = DEFAULT_RES
    lat0: float = DEFAULT_LAT0

    @property
    def area_m2(self) -> float:
        return 4 * math.pi * EARTH_RADIUS_M**2 / (2 + 120 * 7**self.res)

    @property
    def edge_m(self) -> float:
        return math.sqrt(2 * self.area_m2 / (3 * math.sqrt(3)))

    @property
    def cos_lat0(self) -> float:
        return math.cos(math.radians(self.lat0))

    # -- point to cell -------------------------------------------------

    def fractional(self, lon: Column, lat: Column) -> Column:
        """Struct ``(qf, rf)``: fractional axial coordinates of each point."""
        e = self.edge_m
        x = F.lit(EARTH_RADIUS_M * self.cos_lat0) * F.radians(lon) / F.lit(e)
        y = F.lit(EARTH_RADIUS_M) * F.sin(F.radians(lat)) / F.lit(self.cos_lat0 * e)
        qf = x * F.lit(math.sqrt(3)) / F.lit(3.0) - y / F.lit(3.0)
        rf = F.lit(2.0) * y / F.lit(3.0)
        return F.struct(qf.alias("qf"), rf.alias("rf"))

    def axial(self, lon: Column, lat: Column) -> Column:
        """Struct ``(q, r)`` of the cell holding each point (bigints)."""
        f = self.fractional(lon, lat)
        return _round_axial(f["qf"], f["rf"])

    def token(self, lon: Column, lat: Column) -> Column:
        """Cell token ``'{res}_{q}_{r}'`` of each point."""
        return axial_token(self.axial(lon, lat), self.res)

    # -- cell to centre ------------------------------------------------

    def centre(self, token: Column) -> Column:
        """Struct ``(lon, lat)`` of the centre of a cell token of this grid."""
        parts = F.split(token, "_")
        q = F.get(parts, 1).cast("double")
        r = F.get(parts, 2).cast("double")
        x = F.lit(math.sqrt(3)) * (q + r / F.lit(2.0))
        y = F.lit(1.5) * r
        e = self.edge_m
        lon = F.degrees(x * F.lit(e) / F.lit(EARTH_RADIUS_M * self.cos_lat0))
        lat = F.degrees(F.asin(y * F.lit(e * self.cos_lat0) / F.lit(EARTH_RADIUS_M)))
        return F.struct(lon.alias("lon"), lat.alias("lat"))


def _round_axial(qf: Column, rf: Column) -> Column:
    """Cube rounding of fractional axial coordinates to the nearest hexagon."""
    sf = -qf - rf
    q = F.floor(qf + F.lit(0.5))
    r = F.floor(rf + F.lit(0.5))
    s = F.floor(sf + F.lit(0.5))
    dq = F.abs(q - qf)
    dr = F.abs(r - rf)
    ds = F.abs(s - sf)
    q_fix = dq > dr
    q_fix = q_fix & (dq > ds)
    q_out = F.when(q_fix, -r - s).otherwise(q)
    r_out = F.when(q_fix, r).when(dr > ds, -q - s).otherwise(r)
    return F.struct(q_out.cast("bigint").alias("q"), r_out.cast("bigint").alias("r"))


def axial_token(axial: Column, res: int) -> Column:
    return F.concat(F.lit(f"{res}_"), axial["q"].cast("string"), F.lit("_"), axial["r"].cast("string"))


def points_to_tokens(points: Column, grid: Grid) -> Column:
    """Map an ``array<struct<lon,lat>>`` column to an ``array<string>`` of tokens.

    Several short passes over the array: inside a lambda an expression that is
    used twice is evaluated twice, so each pass keeps what the next one needs.
    The rounding is that of :func:`_round_axial`.
    """
    half = F.lit(0.5)
    frac = F.transform(points, lambda p: grid.fractional(p["lon"], p["lat"]))
    near = F.transform(
        frac,
        lambda a: F.struct(
            a["qf"].alias("qf"), a["rf"].alias("rf"), (-a["qf"] - a["rf"]).alias("sf"),
            F.floor(a["qf"] + half).alias("q"), F.floor(a["rf"] + half).alias("r"), F.floor(-a["qf"] - a["rf"] + half).alias("s"),
        ),
    )
    off = F.transform(
        near,
        lambda a: F.struct(
            a["q"].alias("q"), a["r"].alias("r"), a["s"].alias("s"),
            F.abs(a["q"] - a["qf"]).alias("dq"), F.abs(a["r"] - a["rf"]).alias("dr"), F.abs(a["s"] - a["sf"]).alias("ds"),
        ),
    )
    token = lambda q, r: axial_token({"q": q, "r": r}, grid.res)
    return F.transform(
        off,
        lambda a: F.when((a["dq"] > a["dr"]) & (a["dq"] > a["ds"]), token(-a["r"] - a["s"], a["r"]))
        .when(a["dr"] > a["ds"], token(a["q"], -a["q"] - a["s"]))
        .otherwise(token(a["q"], a["r"])),
    )


def with_token(df, lon: str, lat: str, out: str, grid: Grid, keep: bool = False):
    """Add column ``out``: the cell token of columns ``lon``/``lat``, in staged projections.

    Fractional coordinates, rounding and formatting are separate projections;
    each intermediate is used several times by the next, so the optimizer keeps
    them apart and every value (and its trigonometry) is computed once per row.
    """
    f = grid.fractional(F.col(lon), F.col(lat))
    staged = df.withColumn(f"{out}_qf", f["qf"]).withColumn(f"{out}_rf", f["rf"])
    ax = _round_axial(F.col(f"{out}_qf"), F.col(f"{out}_rf"))
    staged = staged.withColumn(f"{out}_ax", ax)
    staged = staged.withColumn(out, axial_token(F.col(f"{out}_ax"), grid.res))
    return staged if keep else staged.drop(f"{out}_qf", f"{out}_rf", f"{out}_ax")
