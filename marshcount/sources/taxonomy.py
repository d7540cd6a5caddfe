"""The bird taxonomy: name, taxonomic order, migratory status and 1% estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshcount.config import BROADCAST_MAX_ROWS

TAXONOMY_COLUMNS: tuple[str, ...] = ("common_name", "taxon_order", "migratory_status", "one_percent_estimate")

# Header names of the published checklist file and the names used here.
CSV_HEADERS: tuple[tuple[str, str], ...] = (
    ("eBird.English.Name.2022", "common_name"),
    ("Order", "taxon_order"),
    ("Migratory.Status.Within.India", "migratory_status"),
    ("Onepercent.Estimates", "one_percent_estimate"),
)


def scan_taxonomy(spark: SparkSession, path: str, headers: tuple[tuple[str, str], ...] = CSV_HEADERS) -> DataFrame:
    """Reads the taxonomy CSV (quoted fields, ``NA`` for missing) and keeps the four columns."""
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "NA")
        .option("multiLine", True)
        .csv(path)
    )
    # R's reader turns spaces and other punctuation of a header into dots.
    by_dots = {c.replace(" ", ".").replace("-", ".").replace("%", "."): c for c in raw.columns}
    missing = [src for src, _ in headers if src not in by_dots]
    if missing:
        raise ValueError(f"taxonomy lacks columns: {', '.join(missing)}")
    cols = [F.col(f"`{by_dots[src]}`").alias(dst) for src, dst in headers]
    out = raw.select(*cols)
    return out.withColumn("one_percent_estimate", F.col("one_percent_estimate").try_cast("double"))


def taxonomy_lookup(taxa: DataFrame) -> DataFrame:
    """The taxonomy reduced to its four analysis columns, values as stored."""
    return taxa.select(*TAXONOMY_COLUMNS)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``.

    The count runs on the cluster; a larger table is returned unmarked and is
    joined by shuffle.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_taxonomy(obs: DataFrame, taxonomy: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds order, status and estimate by exact name.

    A name listed twice repeats its rows; unmatched names keep one row with
    NULL taxonomy columns; a NULL name matches nothing.
    """
    lookup = broadcast_if_small(taxonomy_lookup(taxonomy), max_rows)
    return obs.join(lookup, "common_name", "left")
