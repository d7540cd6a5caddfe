"""Small tables built by the tests: raw export rows, taxonomy and rectangular layers."""

from __future__ import annotations

from pyspark.sql import types as T

from marshcount.sources.export import EXPORT_COLUMNS

RING = T.ArrayType(T.ArrayType(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))
GEOGRAPHIC = 'GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137.0,298.257223563]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
TM = (
    'PROJCS["TM_WGS84_CM82.25",GEOGCS["WGS 84",DATUM["WGS_1984",SPHEROID["WGS 84",6378137.0,298.257223563]],'
    'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]],PROJECTION["Transverse_Mercator"],'
    'PARAMETER["False_Easting",1000000.0],PARAMETER["False_Northing",1000000.0],PARAMETER["Central_Meridian",82.25],'
    'PARAMETER["Scale_Factor",0.9998332],PARAMETER["Latitude_Of_Origin",21.0],UNIT["Meter",1.0]]'
)

DEFAULTS = {
    "category": "species",
    "scientific_name": "Avis test",
    "observation_count": "1",
    "locality_id": "L1",
    "locality_type": "H",
    "reviewed": "0",
    "approved": "1",
    "state": "State",
    "county": "District 1",
    "latitude": "1",
    "longitude": "0.5",
    "observation_date": "2020-01-01",
    "time_observations_started": "06:30:00",
    "observer_id": "obsr1",
    "protocol_type": "Stationary",
    "duration_minutes": "30",
    "effort_distance_km": "",
    "exotic_code": "",
    "number_observers": "1",
    "all_species_reported": "1",
    "group_identifier": "",
    "sampling_event_identifier": "S1",
    "common_name": "Gadwall",
}


def export_rows(spark, rows: list[dict]):
    """A raw export table: every column text, unset fields from DEFAULTS."""
    schema = T.StructType(
        [T.StructField("src_order", T.LongType())] + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    )
    data = []
    for i, r in enumerate(rows):
        full = {**DEFAULTS, **r}
        data.append(tuple([full.get("src_order", i + 1)] + [full[c] for c in EXPORT_COLUMNS]))
    return spark.createDataFrame(data, schema)


def rectangle(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]]


def layer(spark, features: list[tuple], crs: str = GEOGRAPHIC, extra: dict | None = None):
    """Polygon layer rows (objectid, feature_order, rings) plus optional attribute columns."""
    fields = [
        T.StructField("objectid", T.LongType()),
        T.StructField("feature_order", T.LongType()),
        T.StructField("crs", T.StringType()),
        T.StructField("rings", RING),
    ]
    extra = extra or {}
    for name, (dtype, _) in extra.items():
        fields.append(T.StructField(name, dtype))
    data = []
    for i, (oid, order, rings) in enumerate(features):
        data.append(tuple([oid, order, crs, rings] + [vals[i] for _, vals in extra.values()]))
    return spark.createDataFrame(data, T.StructType(fields))


def taxonomy(spark, rows: list[tuple]):
    schema = T.StructType(
        [
            T.StructField("common_name", T.StringType()),
            T.StructField("taxon_order", T.StringType()),
            T.StructField("migratory_status", T.StringType()),
            T.StructField("one_percent_estimate", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
