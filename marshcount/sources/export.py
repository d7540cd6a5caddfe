"""Reading the checklist export.

The export arrives either as tab-separated text with a header or as a table
whose columns are all text.  Both paths pick the analysis columns by header
name, map the missing-value tokens to NULL and give the columns their types,
so nothing downstream depends on column position or on how the file quoted
its fields.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marshcount.config import NULL_TOKENS

# Analysis columns of the export, in export order, with their types.
EXPORT_TYPES: tuple[tuple[str, str], ...] = (
    ("category", "string"),
    ("common_name", "string"),
    ("scientific_name", "string"),
    ("observation_count", "string"),
    ("locality_id", "string"),
    ("locality_type", "string"),
    ("reviewed", "int"),
    ("approved", "int"),
    ("state", "string"),
    ("county", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("observation_date", "string"),
    ("time_observations_started", "string"),
    ("observer_id", "string"),
    ("protocol_type", "string"),
    ("duration_minutes", "int"),
    ("effort_distance_km", "double"),
    ("exotic_code", "string"),
    ("number_observers", "int"),
    ("all_species_reported", "int"),
    ("group_identifier", "string"),
    ("sampling_event_identifier", "string"),
)
EXPORT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in EXPORT_TYPES)

# Column that records file order; every "first row" rule reads it.
ORDER_COLUMN = "src_order"

# Numbers of that column set aside per byte of a file, and per file of up to a terabyte.  A task reads about as
# many bytes as lie between two block starts, so the numbers of its rows end before those of the next block.
ORDER_PER_BYTE = 64
ORDER_PER_FILE = ORDER_PER_BYTE * 2**40


def normalize_header(name: str) -> str:
    """Lower snake case: ``COMMON NAME`` and ``COMMON.NAME`` become ``common_name``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def scan_observations(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read tab-separated export files with a header, every field as text.

    Quotes are ordinary characters, as in the export format, so a stray
    quote cannot swallow the following fields.  File order is recorded as
    ``src_order``, a number that grows in the order the rows appear in the
    files, taken by path: as a number it is cheap to carry and to compare
    on every row.
    """
    raw = (
        spark.read.option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    columns = raw.columns
    files = spark.createDataFrame(list(enumerate(sorted(raw.inputFiles()))), "_rank long, _path string")
    place = F.input_file_block_start() * ORDER_PER_BYTE + F.monotonically_increasing_id() % 2**33
    placed = raw.withColumns({"_file": F.input_file_name(), "_place": place})
    ranked = placed.join(F.broadcast(files), F.col("_file") == F.col("_path"))
    return ranked.withColumn(ORDER_COLUMN, F.col("_rank") * ORDER_PER_FILE + F.col("_place")).select(
        *[f"`{c}`" for c in columns], ORDER_COLUMN
    )


def select_by_header(df: DataFrame, wanted: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """Keep ``src_order`` and the wanted columns, found by normalised header name.

    Fails before any work when a wanted column is missing.  Columns may sit
    anywhere in the file; extra columns are dropped and Catalyst prunes them
    from the scan.
    """
    by_norm: dict[str, str] = {}
    for name in df.columns:
        by_norm.setdefault(normalize_header(name), name)
    missing = [c for c in (ORDER_COLUMN, *wanted) if c not in by_norm]
    if missing:
        raise ValueError(f"export lacks required columns: {', '.join(missing)}")
    return df.select(*[F.col(f"`{by_norm[c]}`").alias(c) for c in (ORDER_COLUMN, *wanted)])


def null_tokens(c: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text, or NULL when it is one of the missing-value tokens."""
    return F.when(~c.isin(*tokens), c)


def normalize_values(
    df: DataFrame,
    types: tuple[tuple[str, str], ...] = EXPORT_TYPES,
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Map missing-value tokens to NULL, then type the columns.

    Text that is not a valid number becomes NULL rather than failing the
    job.  Text columns keep their exact value: no trimming or case folding.
    """
    type_of = dict(types)
    out = []
    for name in df.columns:
        c = F.col(name)
        t = type_of.get(name)
        if t is None:
            out.append(c)
            continue
        cleaned = null_tokens(c.cast("string"), tokens)
        out.append((cleaned if t == "string" else cleaned.try_cast(t)).alias(name))
    return df.select(*out)


def read_export_table(spark: SparkSession, path: str) -> DataFrame:
    """Read an export stored as a Parquet table of text columns."""
    return spark.read.parquet(path)


def normalized_export(raw: DataFrame) -> DataFrame:
    """The 23 analysis columns plus ``src_order``, typed, with NULL tokens mapped."""
    return normalize_values(select_by_header(raw))
