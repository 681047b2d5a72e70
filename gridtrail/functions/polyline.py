"""Polyline text ``[[lon,lat],...]`` to typed points, as JVM expressions.

The parser never raises.  Each row gets a ``status``:

* ``empty``   - ``''``, ``'[]'`` or ``'[[]]'`` (white space ignored);
* ``invalid`` - null, text that is not a JSON array of arrays of JSON numbers,
  or a point with fewer than two numbers or an out-of-range coordinate;
* ``ok``      - anything else; values after the second in a point are ignored.

Well-formedness is checked without recursion-heavy regular expressions, so
trips of thousands of points cannot overflow a task thread's stack: every JSON
number becomes ``0``, white space is dropped, each point becomes ``P`` (two
or more numbers), ``S`` (one) or ``E`` (none), and the list is well formed
exactly when removing every ``,X`` that follows a point leaves one point or
``[]``.  A well-formed list with an ``S`` or ``E`` point has a bad point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A JSON number (RFC 8259): no leading '+', '.', or zeros; optional fraction and exponent.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
#: JSON white space.
JSON_SPACE = r"[ \t\n\r]"

POINTS_TYPE = "array<struct<lon:double,lat:double>>"


def _shape(text: Column) -> Column:
    """Reduce text to its bracket shape over the alphabet ``[ ] , 0``."""
    return F.regexp_replace(F.regexp_replace(text, JSON_NUMBER, "0"), JSON_SPACE, "")


def _marked(shape: Column) -> Column:
    """Points become ``P`` (two or more numbers), ``S`` (one number) or ``E`` (none)."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(shape, r"\[0,0(?:,0)*\]", "P"), r"\[0\]", "S"), r"\[\]", "E")


def _collapsed(marked: Column) -> Column:
    """Drop every ``,X`` that follows a point; a well-formed list leaves one point or none."""
    return F.regexp_replace(marked, r"(?<=[PSE]),[PSE]", "")


def parse_stages(df: DataFrame, text: str, prefix: str = "", axis_order: str = "lonlat") -> DataFrame:
    """Add ``status``, ``reason``, ``points`` and ``n_points`` (with ``prefix``) for column ``text``.

    ``axis_order`` says which value of a point comes first: ``lonlat`` or ``latlon``.

    Each expensive step (regular expressions, JSON parse, point extraction)
    is its own projection, so it is computed once per row and reused.
    """
    if axis_order not in ("lonlat", "latlon"):
        raise ValueError(f"axis_order must be lonlat or latlon, not {axis_order}")
    lon_at, lat_at = (0, 1) if axis_order == "lonlat" else (1, 0)
    t = F.col(text)
    s1 = df.withColumn("_shape", _shape(t)).withColumn("_raw", F.from_json(t, "array<array<double>>"))
    s2 = s1.withColumn("_marked", _marked(F.col("_shape"))).withColumn("_list", _collapsed(F.col("_marked"))).withColumn(
        "_pts", F.transform("_raw", lambda p: F.struct(F.get(p, lon_at).alias("lon"), F.get(p, lat_at).alias("lat")))
    )
    lons, lats = F.col("_pts.lon"), F.col("_pts.lat")
    in_range = (F.array_min(lons) >= -180.0) & (F.array_max(lons) <= 180.0) & (F.array_min(lats) >= -90.0) & (F.array_max(lats) <= 90.0)
    is_empty = F.col("_shape").isin("", "[]", "[[]]")
    reason = (
        F.when(t.isNull(), F.lit("null"))
        .when(is_empty, F.lit(None).cast("string"))
        .when(~F.col("_list").isin("[P]", "[S]", "[E]", "[]") | F.col("_raw").isNull(), F.lit("malformed"))
        .when(F.col("_marked").rlike("[SE]") | ~in_range, F.lit("bad_point"))
    )
    s3 = s2.withColumn(prefix + "reason", reason)
    status = F.when(is_empty & t.isNotNull(), "empty").when(F.col(prefix + "reason").isNotNull(), "invalid").otherwise("ok")
    s4 = s3.withColumn(prefix + "status", status)
    st = F.col(prefix + "status")
    points = F.when(st == "ok", F.col("_pts")).when(st == "empty", F.array().cast(POINTS_TYPE)).otherwise(F.lit(None).cast(POINTS_TYPE))
    s5 = s4.withColumn(prefix + "points", points)
    s6 = s5.withColumn(prefix + "n_points", F.size(prefix + "points"))
    out = s6.drop("_shape", "_raw", "_marked", "_list", "_pts")
    return barrier(out, [prefix + c for c in ("status", "reason", "points", "n_points")])


def barrier(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stop the optimizer from pushing filters on ``columns`` below this projection.

    A filter on a derived column (``status = 'ok'``, or the non-empty check
    Spark infers for ``explode(points)``) would otherwise be rewritten in terms
    of the whole parse and pushed down to the scan: the parse would then run
    twice, and the first time inside the scan tasks, before any repartition.
    Wrapping the columns in a condition on ``spark_partition_id()`` (always
    true, but not deterministic) keeps every downstream filter above the
    parse, so it runs once per row.
    """
    keep = F.spark_partition_id() >= 0
    return df.select(*[F.when(keep, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def parse_polyline(text: Column) -> Column:
    """Struct ``(status, reason, points, n_points)`` for a polyline column.

    ``reason`` is null unless the status is ``invalid``; it is ``null``,
    ``malformed`` or ``bad_point``.  Prefer :func:`parse_stages` on a
    DataFrame, which computes each step once.
    """
    shape = _shape(text)
    raw = F.from_json(text, "array<array<double>>")
    pts = F.transform(raw, lambda p: F.struct(F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat")))
    lons, lats = pts["lon"], pts["lat"]
    in_range = (F.array_min(lons) >= -180.0) & (F.array_max(lons) <= 180.0) & (F.array_min(lats) >= -90.0) & (F.array_max(lats) <= 90.0)
    marked = _marked(shape)
    lst = _collapsed(marked)
    is_empty = shape.isin("", "[]", "[[]]")
    reason = (
        F.when(text.isNull(), F.lit("null"))
        .when(is_empty, F.lit(None).cast("string"))
        .when(~lst.isin("[P]", "[S]", "[E]", "[]") | raw.isNull(), F.lit("malformed"))
        .when(marked.rlike("[SE]") | ~in_range, F.lit("bad_point"))
    )
    status = F.when(is_empty & text.isNotNull(), "empty").when(reason.isNotNull(), "invalid").otherwise("ok")
    points = F.when(status == "ok", pts).when(status == "empty", F.array().cast(POINTS_TYPE)).otherwise(F.lit(None).cast(POINTS_TYPE))
    return F.struct(status.alias("status"), reason.alias("reason"), points.alias("points"), F.size(points).alias("n_points"))


def format_polyline(points: Column) -> Column:
    """``array<struct<lon,lat>>`` to ``[[lon,lat],...]`` with six decimals, no spaces."""

    def fmt(v: Column) -> Column:
        return F.format_string("%.6f", v)

    body = F.array_join(F.transform(points, lambda p: F.concat(F.lit("["), fmt(p["lon"]), F.lit(","), fmt(p["lat"]), F.lit("]"))), ",")
    return F.concat(F.lit("["), body, F.lit("]"))
