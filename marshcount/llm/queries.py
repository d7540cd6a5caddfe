"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a Spark session and the folder that holds ``documents``,
``embeddings`` and ``labels`` as ``<name>.parquet``, and covers whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marshcount.llm import language, language_model, mixing, nearest, packing, personal_data, toxicity, whitening
from marshcount.llm.exact_dedup import exact_duplicates
from marshcount.llm.mixture_packing import pack_to_mixture
from marshcount.llm.near_duplicates import near_duplicate_groups
from marshcount.llm.repeated_text import remove_repeated_text
from marshcount.llm.spelling import spelling_forms

TOXIC_FROM = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone, so that it never moves between training and test."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path(file: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of each vector whose id is divisible by 20."""
    return nearest.nearest_neighbours(_read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def _count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.startswith(f"{kind}:"))).cast("long")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each kind of personal data per document, a digest of the pattern finds, and all spans."""
    docs = _read(spark, root, "documents")
    field = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.find_personal_data("text", field).alias("found"))
    kinds = F.split("found.base", ",")
    counts = [_count_of(kinds, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), F.col("found.spans").alias("spans"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    docs = _read(spark, root, "documents")
    model = language.train(docs.where(_fold(5) != 0))
    named = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), language.identify_language("text", model).alias("found"))
    return named.select("doc_id", "held_out", "found.*")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of equal texts and the row that stays."""
    return exact_duplicates(_read(spark, root, "documents"))


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    return remove_repeated_text(_read(spark, root, "documents"))


def toxicity_model(docs: DataFrame, labels: DataFrame, cfg: toxicity.FtrlConfig = toxicity.FtrlConfig()):
    """The toxicity model learned from two thirds of the labelled documents.

    The sample is drawn from the labels, so only its documents' texts are moved.
    """
    usable = labels.select("doc_id", "toxic").where(_fold(3) != 1)
    drawn = [
        usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(cfg.rows_per_class) for value in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    return toxicity.train(sample, label="toxic", cfg=cfg)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity score and whether it is taken as toxic."""
    docs = _read(spark, root, "documents")
    weights = toxicity_model(docs, _read(spark, root, "labels"))
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity_score("text", weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of texts that share most of their five-word shingles."""
    return near_duplicate_groups(_read(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's stupid-backoff score under the n-gram counts of all others."""
    return language_model.backoff_scores(_read(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's whitened coordinates along the eight components that vary most, one row for each."""
    vectors = _read(spark, root, "embeddings")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], schema)
    rows = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.element_at(F.lit(model.explained.tolist()), F.col("at") + 1)
    columns = [F.col("id"), F.col("at") + 1, F.lit(model.count), F.col("deviation"), F.col("whitened"), explained, F.lit(model.identity_error)]
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return rows.select(*[c.cast(t).alias(n) for c, n, t in zip(columns, names, types, strict=True)])


def mixture_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences that mirror the corpus' mix of sources."""
    return pack_to_mixture(_read(spark, root, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each word of the corpus with the much more frequent word that it probably misspells."""
    return spelling_forms(_read(spark, root, "documents")).select("word", "form", "root", "n", "n_near", "form_n")
