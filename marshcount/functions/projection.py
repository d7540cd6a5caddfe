"""Transverse Mercator on WGS 84, written as Spark column arithmetic.

Both polygon layers are stored in a Transverse Mercator grid (metres) while
checklists carry longitude and latitude.  Conversions use Krüger's series to
fourth order in the third flattening n (Karney, "Transverse Mercator with an
accuracy of a few nanometers", J. Geodesy 2011), whose truncation error is
far below a millimetre inside a few thousand kilometres of the central
meridian.  The projection parameters are read from each row's WKT text, so a
table may mix layers; any system other than this projection or plain
longitude/latitude on WGS 84 is rejected with an error.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.sources.taxonomy import broadcast_if_small

# WGS 84 ellipsoid: semi-major axis (m) and inverse flattening.
WGS84_A = 6378137.0
WGS84_INVF = 298.257223563

_F = 1.0 / WGS84_INVF
_N = _F / (2.0 - _F)
_E = math.sqrt(_F * (2.0 - _F))
# Rectifying radius.
_RECT_A = WGS84_A / (1.0 + _N) * (1.0 + _N**2 / 4.0 + _N**4 / 64.0)
# Series coefficients (Karney 2011): alpha for the forward map from the
# conformal sphere, beta for its inverse, delta from conformal to geodetic
# latitude.
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
    4397 * _N**4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)

KIND_TM = "transverse_mercator"
KIND_GEOGRAPHIC = "geographic"
TM_PARAMETERS = ("Central_Meridian", "Scale_Factor", "False_Easting", "False_Northing", "Latitude_Of_Origin")


def _param(crs: Column, name: str) -> Column:
    pattern = r'(?i)PARAMETER\[\s*"' + name + r'"\s*,\s*([-+0-9.eE]+)\s*\]'
    return F.regexp_extract(crs, pattern, 1).try_cast("double")


def _is_wgs84(crs: Column) -> Column:
    spheroid = r'(?i)SPHEROID\[\s*"[^"]*"\s*,\s*([-+0-9.eE]+)\s*,\s*([-+0-9.eE]+)'
    a = F.regexp_extract(crs, spheroid, 1).try_cast("double")
    invf = F.regexp_extract(crs, spheroid, 2).try_cast("double")
    return (F.abs(a - WGS84_A) < 1e-3) & (F.abs(invf - WGS84_INVF) < 1e-6)


def crs_kind(crs: Column) -> Column:
    """``transverse_mercator``, ``geographic`` or NULL for anything unsupported."""
    text = F.trim(crs)
    tm = (
        text.rlike(r"(?i)^PROJCS\[")
        & text.rlike(r'(?i)PROJECTION\[\s*"Transverse_Mercator"\s*\]')
        & _is_wgs84(text)
        & text.rlike(r'(?i)UNIT\[\s*"Met(er|re)"\s*,\s*1(\.0*)?\s*[\],]')
        & reduce(and_, [_param(text, name).isNotNull() for name in TM_PARAMETERS])
    )
    geographic = (text.rlike(r"(?i)^GEOGCS\[") & _is_wgs84(text)) | F.upper(text).isin(
        "EPSG:4326", "OGC:CRS84", "WGS84"
    )
    return F.when(tm, F.lit(KIND_TM)).when(geographic, F.lit(KIND_GEOGRAPHIC))


def tm_parameters(crs: Column) -> Column:
    """Struct of the grid's origin, scale and false origin, plus its meridian arc."""
    lat0 = _param(crs, "Latitude_Of_Origin")
    return F.struct(
        _param(crs, "Central_Meridian").alias("lon0"),
        _param(crs, "Scale_Factor").alias("k0"),
        _param(crs, "False_Easting").alias("fe"),
        _param(crs, "False_Northing").alias("fn"),
        meridian_arc(lat0).alias("m0"),
    )


def _conformal_tan(phi: Column) -> Column:
    """tan of the conformal latitude for geodetic latitude ``phi`` (radians)."""
    tau = F.tan(phi)
    sigma = F.sinh(F.lit(_E) * F.atanh(F.lit(_E) * tau / F.sqrt(1 + tau * tau)))
    return tau * F.sqrt(1 + sigma * sigma) - sigma * F.sqrt(1 + tau * tau)


def meridian_arc(lat_deg: Column) -> Column:
    """Distance (m, unscaled) along the meridian from the equator to ``lat_deg``."""
    chi = F.atan(_conformal_tan(F.radians(lat_deg)))
    xi = chi
    for j, a in enumerate(_ALPHA, start=1):
        xi = xi + F.lit(a) * F.sin(F.lit(2.0 * j) * chi)
    return F.lit(_RECT_A) * xi


def forward(lon: Column, lat: Column, p: Column) -> tuple[Column, Column]:
    """(easting, northing) in metres for longitude/latitude in degrees.

    ``p`` is a :func:`tm_parameters` struct.  Expressions are built in one
    piece; use :func:`with_projected_point` on tables so shared terms are
    computed once.
    """
    lam = F.radians(lon - p["lon0"])
    taup = _conformal_tan(F.radians(lat))
    xip = F.atan2(taup, F.cos(lam))
    etap = F.asinh(F.sin(lam) / F.sqrt(taup * taup + F.cos(lam) * F.cos(lam)))
    return _forward_tail(xip, etap, p)


def _forward_tail(xip: Column, etap: Column, p: Column) -> tuple[Column, Column]:
    xi, eta = xip, etap
    for j, a in enumerate(_ALPHA, start=1):
        k = F.lit(2.0 * j)
        xi = xi + F.lit(a) * F.sin(k * xip) * F.cosh(k * etap)
        eta = eta + F.lit(a) * F.cos(k * xip) * F.sinh(k * etap)
    easting = p["fe"] + p["k0"] * F.lit(_RECT_A) * eta
    northing = p["fn"] + p["k0"] * (F.lit(_RECT_A) * xi - p["m0"])
    return easting, northing


def _stage(values: Column, fn) -> Column:
    return F.transform(values, fn)


def with_projected_point(
    df: DataFrame, lon: str, lat: str, crs: Column, x_out: str = "easting", y_out: str = "northing"
) -> DataFrame:
    """Adds grid coordinates for a longitude/latitude pair.

    NULL coordinates give NULL results.  ``crs`` must be a Transverse
    Mercator system; anything else raises an error when evaluated.  The
    series runs in stages over a one-element array so each intermediate
    value is computed once per row.
    """
    kind = crs_kind(crs)
    p = F.when(kind == KIND_TM, tm_parameters(crs)).otherwise(
        F.raise_error(F.lit("unsupported coordinate system for projection"))
    )
    start = F.array(F.struct(F.col(lon).alias("lon"), F.col(lat).alias("lat"), p.alias("p")))
    s1 = _stage(start, lambda v: F.struct(
        F.radians(v["lon"] - v["p"]["lon0"]).alias("lam"),
        _conformal_tan(F.radians(v["lat"])).alias("taup"),
        v["p"].alias("p"),
    ))
    s2 = _stage(s1, lambda v: F.struct(
        F.atan2(v["taup"], F.cos(v["lam"])).alias("xip"),
        F.asinh(F.sin(v["lam"]) / F.sqrt(v["taup"] * v["taup"] + F.cos(v["lam"]) * F.cos(v["lam"]))).alias("etap"),
        v["p"].alias("p"),
    ))
    s3 = _stage(s2, lambda v: F.struct(*[c.alias(n) for c, n in zip(_forward_tail(v["xip"], v["etap"], v["p"]), ("e", "n"))]))
    out = df.withColumn("_proj", F.element_at(s3, 1))
    return out.withColumn(x_out, F.col("_proj.e")).withColumn(y_out, F.col("_proj.n")).drop("_proj")


def with_crs_parameters(df: DataFrame, crs: str = "crs") -> DataFrame:
    """Adds ``_kind`` and ``_p`` (projection parameters) for each row's system.

    Parameters are parsed once per distinct system text and joined back, so
    the text is never re-parsed per vertex.  They are broadcast after a count,
    as nearly all rows of a layer share one system.
    """
    systems = df.select(crs).distinct().where(F.col(crs).isNotNull())
    params = systems.select(crs, crs_kind(F.col(crs)).alias("_kind"), tm_parameters(F.col(crs)).alias("_p"))
    return df.join(broadcast_if_small(params), crs, "left")


def _inverse_stage1(v: Column, p: Column) -> Column:
    xi = ((v["y"] - p["fn"]) / p["k0"] + p["m0"]) / F.lit(_RECT_A)
    eta = (v["x"] - p["fe"]) / (p["k0"] * F.lit(_RECT_A))
    return F.struct(xi.alias("xi"), eta.alias("eta"))


def _inverse_stage2(v: Column) -> Column:
    xi, eta = v["xi"], v["eta"]
    xip, etap = xi, eta
    for j, b in enumerate(_BETA, start=1):
        k = F.lit(2.0 * j)
        xip = xip - F.lit(b) * F.sin(k * xi) * F.cosh(k * eta)
        etap = etap - F.lit(b) * F.cos(k * xi) * F.sinh(k * eta)
    return F.struct(xip.alias("xip"), etap.alias("etap"))


def _inverse_stage3(v: Column) -> Column:
    xip, etap = v["xip"], v["etap"]
    return F.struct(
        F.asin(F.sin(xip) / F.cosh(etap)).alias("chi"),
        F.atan2(F.sinh(etap), F.cos(xip)).alias("lam"),
    )


def _inverse_stage4(v: Column, p: Column) -> Column:
    chi = v["chi"]
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
    return F.struct((p["lon0"] + F.degrees(v["lam"])).alias("x"), F.degrees(phi).alias("y"))


def _map_vertices(rings: Column, fn) -> Column:
    return F.transform(rings, lambda ring: F.transform(ring, fn))


def inverse_rings(rings: Column, p: Column) -> Column:
    """Rings in grid metres to rings in longitude (x) and latitude (y), vertex by vertex."""
    r = _map_vertices(rings, lambda v: _inverse_stage1(v, p))
    r = _map_vertices(r, _inverse_stage2)
    r = _map_vertices(r, _inverse_stage3)
    return _map_vertices(r, lambda v: _inverse_stage4(v, p))


def reproject_layer(layer: DataFrame, rings: str = "rings", crs: str = "crs") -> DataFrame:
    """Converts every vertex to longitude/latitude on WGS 84.

    Ring count, vertex count and vertex order are kept; NULL geometry stays
    NULL.  Rows already in longitude/latitude pass unchanged, and a row in
    any other system fails the job.
    """
    staged = with_crs_parameters(layer, crs)
    converted = inverse_rings(F.col(rings), F.col("_p"))
    out = F.when(F.col("_kind") == KIND_TM, converted).when(
        F.col("_kind") == KIND_GEOGRAPHIC, F.col(rings)
    ).otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(F.col(crs), F.lit("NULL")))))
    return staged.withColumn(rings, out).drop("_kind", "_p").select(*layer.columns)
