"""A small local session for the corpus operators."""

import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, copy string, steps int"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    yield session


@pytest.fixture
def documents(spark):
    """Builds a table of documents, with extra columns named like those that operators add."""

    def build(texts, langs=None, sources=None):
        langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
        rows = [(i, t, a, b, "own", 7) for i, (t, a, b) in enumerate(zip(texts, langs, sources, strict=True))]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
