"""From a table of documents to packed training sequences, in five stages.

Toxic documents go, then exact copies and near copies; what is left is repeated to
the target weights of its sources and packed into sequences.  Every stage works
on all rows that the one before it kept, and is written before the next one starts; then the table before it is deleted.

Documents may lack an id or share one: rows are told apart by their place in the stage's input, which must be
a saved table.  NULL and empty texts are documents like others; an empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marshcount.llm import queries as Q
from marshcount.llm.exact_dedup import exact_duplicates
from marshcount.llm.mixing import mix_sources
from marshcount.llm.near_duplicates import near_duplicate_groups
from marshcount.llm.packing import pack_documents
from marshcount.llm.staging import discard, staged
from marshcount.llm.toxicity import toxicity_score

ROW = "_document_row"


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    weights = Q.toxicity_model(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity_score("text", weights) < Q.TOXIC_FROM)


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number, the same in every pass over a saved table.

    Ids can be NULL or repeated, so they don't tell rows apart.
    """
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    rows = _numbered(docs)
    keyed = rows.select(F.struct("doc_id", ROW).alias("doc_id"), "text")
    kept = exact_duplicates(keyed).where("kept").select(F.col(f"doc_id.{ROW}").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    rows = _numbered(docs)
    groups = near_duplicate_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return rows.join(first, ROW, "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents with their places in training sequences.

    ``document_row`` tells the copies of a repeated document apart.
    """
    rows = _numbered(docs)
    pieces = pack_documents(rows, Q.tokenizer_path(), id_col=ROW).withColumnRenamed("doc_id", "document_row")
    return rows.select("doc_id", F.col(ROW).alias("document_row")).join(pieces, "document_row")


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``."""
    docs, before = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet"), None
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "_"))
        if before is not None:
            discard(before)
        before = docs
    return docs
