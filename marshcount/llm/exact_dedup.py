"""Exact deduplication by content-defined chunk recipes.

Each text is cut where its own content says so (the first sentence or line
end after ``MIN_CHUNK`` characters), and becomes a recipe: the ordered list of
its chunks' 64-bit identifiers.  Two texts are equal when their recipes are.
An identifier is trusted only after a check over all chunks that it never
stands for two different SHA-256 digests; documents holding one that does are
compared by their digests instead.  Only identifiers move between machines,
never the texts, however long they are.

Odd input: a NULL text counts as empty, and empty texts are equal to each other.
Of equal texts the row with the largest id stays.  An empty table gives an
empty result.  Other columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marshcount.llm.staging import staged

MIN_CHUNK = 512
MAX_CHUNK = 4096


def content_chunks(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """The text as an array of content-defined chunks; joined, they are the text."""
    cut = rf"(?s).{{{shortest},{longest}}}?[.!?\n]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(cut), F.lit(0))


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, digest of the text, ordered chunk identifiers and their SHA-256 digests."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"), content_chunks(text).alias("c"))
    return chunks.select(
        "doc_id",
        "text_sha256",
        F.transform("c", lambda x: F.xxhash64(x)).alias("chunk_ids"),
        F.transform("c", lambda x: F.unhex(F.sha2(x, 256))).alias("digests"),
    )


def ambiguous_chunk_ids(recipes: DataFrame) -> DataFrame:
    """Identifiers that stand for more than one chunk text."""
    pairs = recipes.select(F.explode(F.arrays_zip("chunk_ids", "digests")).alias("c"))
    seen = pairs.groupBy(F.col("c.chunk_ids").alias("chunk_id")).agg(
        F.min("c.digests").alias("low"), F.max("c.digests").alias("high")
    )
    return seen.where(F.col("low") != F.col("high")).select("chunk_id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    recipes = staged(chunk_recipes(docs, id_col, text_col), "chunk_recipes")
    ambiguous = ambiguous_chunk_ids(recipes).cache()
    if ambiguous.isEmpty():
        keyed = recipes.select("doc_id", "text_sha256", "chunk_ids")
    else:
        unsure = (
            recipes.select("doc_id", F.explode("chunk_ids").alias("chunk_id"))
            .join(ambiguous, "chunk_id", "left_semi")
            .select("doc_id")
            .distinct()
            .withColumn("unsure", F.lit(True))
        )
        by_digest = F.transform("digests", lambda d: F.conv(F.substring(F.hex(d), 1, 15), 16, 10).cast("long"))
        more = F.transform("digests", lambda d: F.conv(F.substring(F.hex(d), 16, 15), 16, 10).cast("long"))
        keyed = recipes.join(unsure, "doc_id", "left").select(
            "doc_id",
            "text_sha256",
            F.when(F.col("unsure"), F.concat(by_digest, more)).otherwise(F.col("chunk_ids")).alias("chunk_ids"),
        )
    ambiguous.unpersist()
    groups = keyed.groupBy("chunk_ids").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    repeated = staged(groups.where("group_size > 1"), "repeated_recipes")
    return keyed.join(repeated, "chunk_ids", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )
