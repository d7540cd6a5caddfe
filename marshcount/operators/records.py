"""Records of an export that arrive more than once.

An export is delivered again and again, and a record can come back unchanged or edited under
the same identifier.  Each such row is a version of the record; the latest edit is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshcount.functions.calendar import parse_date
from marshcount.plans.workspace import cut_lineage
from marshcount.sources.export import EXPORT_COLUMNS, EXPORT_TYPES, ORDER_COLUMN, normalize_values, select_by_header

RECORD_ID = "global_unique_identifier"
EDITED = "last_edited_date"
VERSIONS = "versions"
ROW, DELIVERY = "_row", "_delivery"  # a row's own number, and the place of its delivery among those merged
_BITMAP_BITS = 32768  # of one bitmap that Spark builds
MAX_MARKED_BITS = 2**29  # 64 MB
RECORD_COLUMNS: tuple[str, ...] = (ORDER_COLUMN, RECORD_ID, EDITED, VERSIONS, *EXPORT_COLUMNS)


def record_versions(raw: DataFrame) -> DataFrame:
    """Export rows with identifier, edit date and analysis columns, typed, each standing for one version.

    A table that an earlier merge wrote keeps its ``versions``, the number of rows merged into each record.
    """
    merged = VERSIONS in raw.columns
    wanted = (RECORD_ID, EDITED, *([VERSIONS] if merged else []), *EXPORT_COLUMNS)
    types = ((RECORD_ID, "string"), (EDITED, "string"), *EXPORT_TYPES)
    rows = normalize_values(select_by_header(raw, wanted), types).withColumn(EDITED, parse_date(F.col(EDITED)))
    versions = F.col(VERSIONS) if merged else F.lit(1)
    return rows.withColumn(VERSIONS, versions.cast("long")).select(*RECORD_COLUMNS)


def repeated_records(rows: DataFrame) -> DataFrame:
    """Identifiers that several rows share, with the current one's row number and the number of versions.

    The latest edit is current, a missing date being older than any; ties go to the later delivery,
    then to the later place in the file.  Rows are combined per task first, so a record delivered very often is no heavy group.
    """
    latest = F.struct(EDITED, DELIVERY, ORDER_COLUMN, ROW)
    found = rows.where(F.col(RECORD_ID).isNotNull()).groupBy(RECORD_ID).agg(
        F.max_by(ROW, latest).alias("current_row"), F.sum(VERSIONS).alias("all_versions"), F.count("*").alias("rows")
    )
    return found.where("rows > 1").drop("rows")


def split_single(rows: DataFrame, repeated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose identifier is surely theirs alone, and all others, found without a shuffle.

    Hashes of the repeated identifiers are marked in bitmaps of bounded size, which every task gets.  A
    single record that shares a marked hash is among the others.
    """
    bits = min(max(32 * repeated.count(), _BITMAP_BITS), MAX_MARKED_BITS)
    place = F.pmod(F.xxhash64(RECORD_ID), F.lit(bits))
    bitmap, bit = F.floor(place / _BITMAP_BITS), place % _BITMAP_BITS
    marks = repeated.groupBy(bitmap.alias("_bitmap")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.col(RECORD_ID).isNotNull() & (bitmap == F.col("_bitmap")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    few = F.broadcast(cut_lineage(marks))
    return rows.join(few, marked, "left_anti"), rows.join(few, marked, "left_semi")


def with_current(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Adds ``is_current`` and, to current rows, the number of all versions; a row that no other shares its identifier with is current."""
    marked = rows.join(repeated, RECORD_ID, "left")
    current = F.coalesce(F.col("current_row") == F.col(ROW), F.lit(True))
    versions = F.when(current, F.coalesce("all_versions", VERSIONS)).otherwise(F.col(VERSIONS))
    return marked.withColumn("is_current", current).withColumn(VERSIONS, versions).select(*RECORD_COLUMNS, "is_current")
