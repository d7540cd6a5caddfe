"""Documents without an id and repeated rows in the stages from documents to sequences."""

import corpus_pipeline

SHARED = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (None, "a text without an id", "a"),
    (None, "another text without an id", "a"),
    (3, "a repeated row", "a"),
    (3, "a repeated row", "a"),
    (5, "equal texts", "a"),
    (9, "equal texts", "b"),
    (None, "equal texts", "c"),
    (12, SHARED + " end", "a"),
    (11, SHARED, "b"),
    (None, SHARED + " other", "c"),
]


def _kept(stage, spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    return sorted(map(tuple, got.collect()), key=str)


def test_one_row_of_each_equal_text_stays(spark):
    expected = [*ROWS[:3], ROWS[5], *ROWS[7:]]
    assert _kept(corpus_pipeline.without_copies, spark, ROWS) == sorted(expected, key=str)


def test_one_row_of_each_group_of_near_copies_stays(spark):
    expected = [*ROWS[:3], ROWS[4], ROWS[8]]
    assert _kept(corpus_pipeline.without_near_copies, spark, ROWS) == sorted(expected, key=str)


def test_documents_without_an_id_reach_the_sequences(spark):
    docs = spark.createDataFrame(ROWS[:3], "doc_id long, text string, source string")
    packed = corpus_pipeline.packed(spark, docs, "").collect()
    assert sorted(str(r.doc_id) for r in packed) == ["3", "None", "None"]


def test_all_stages_keep_every_clean_document(spark, tmp_path):
    """The whole run, on rows without ids, repeated rows and a table without rows."""
    bad = "you vile awful scum get lost "
    rows = [*ROWS, *[(100 + i, f"{bad}{i} " * 4 if i % 2 else f"herons feed on reed beds at dawn {i}", "a") for i in range(120)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(100 + i, i % 2) for i in range(120)], "doc_id long, toxic int")
    for name, part in (("all", docs), ("none", docs.where("false"))):
        part.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "all")).collect()
    kept = {r.doc_id for r in packed}
    assert not any(i is not None and i >= 100 and i % 2 for i in kept) and len(kept) > 30
    assert len({(r.document_row, r.piece) for r in packed}) == len(packed)
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
