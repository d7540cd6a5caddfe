"""Packing, mixing, models and scores on small made-up texts."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marshcount.llm import queries
from marshcount.llm import language, language_model, mixing, nearest, packing, personal_data, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "It's  a TEST, isn't it?", "a<|endoftext|>b", "été İx ΣΑΣ", "12,3\t... ***", "word " * 5000, "word " * 5000]


def test_pieces_are_the_tokenizers_ids_and_fill_sequences_without_gaps(documents):
    from tokenizers import Tokenizer

    rows = packing.pack_documents(documents(TEXTS * 3), VOCABULARY).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    for i, text in enumerate(TEXTS * 3):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        cut = [ids[at : at + 2048] for at in range(0, len(ids), 2048)]
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [
            (2048 * k, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cut)
        ]
    for sequence in {r.sequence_id for r in rows}:
        placed = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048
    assert packing.pack_documents(documents(TEXTS).where("false"), VOCABULARY).count() == 0


def test_local_search_saves_a_sequence():
    lengths = np.array([6, 6, 5, 5, 5, 3])  # best fit needs 4 bins of 10 here, 3 are enough
    bins = packing.drain_underfull(lengths, np.array([0, 1, 2, 2, 3, 0]), 10)
    assert np.bincount(bins, lengths).max() <= 10
    assert sum(np.bincount(bins, lengths) ** 2) >= 9**2 + 6**2 + 10**2 + 5**2


def test_several_packing_groups_lose_nothing(spark):
    draw = random.Random(4)
    rows = [(i, 0, 0, draw.randint(1, 2048), 0) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = packing.pack_pieces(pieces, group_pieces=500)
    fills = [r.n for r in packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert packed.count() == 3000 and max(fills) <= 2048 and sum(fills) == sum(r[3] for r in rows)
    assert len(fills) <= 1.02 * sum(fills) / 2048 + 2


def test_mixing_reaches_target_weights_and_repeats_itself(documents):
    sources = ["big"] * 3000 + ["small"] * 600 + [None] * 300 + ["unwanted"] * 50
    docs = documents(["x" * 10] * len(sources), sources=sources)
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0, None: 2.0})
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(n) == {"big", "small", None}
    assert abs(n["big"] - 987) < 130 and abs(n["small"] - 987) < 170 and abs(n[None] - 1975) < 230
    assert sorted(mixed.collect()) == sorted(mixing.mix_sources(docs, {"big": 1.0, "small": 1.0, None: 2.0}).collect())
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixed.columns.count("copy") == 1 and "steps" in mixed.columns


def test_documents_without_an_id_are_drawn_one_by_one(spark):
    rows = [(None if i % 2 else i, "same text", "a") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed = mixing.mix_sources(docs, {"a": 1.0})
    with_id, all_rows = mixed.where("doc_id is not null").count(), mixed.count()
    assert 850 < with_id < 1150 and 850 < all_rows - with_id < 1150


def test_poisson_steps_are_the_distribution(spark):
    rates = spark.createDataFrame([("a", 0.3), ("b", 900.0)], "mix_source string, rate double")
    for row in mixing.poisson_steps(rates).collect():
        rate = {"a": 0.3, "b": 900.0}[row.mix_source]
        exact = np.cumsum([math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) for k in range(len(row.steps))])
        assert np.allclose(row.steps, exact, atol=1e-9)


def test_nearest_neighbours_recall_order_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 16))
    vectors[50] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] + [1.0] * 15), (9060, [None] + [1.0] * 15), (9080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    assert got["query_id"].nunique() == 150 and got["vec_id"].max() < 3000
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = 0
    for q, part in got.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        part = part.sort_values("rank")
        assert list(part["rank"]) == list(range(1, 11)) and np.allclose(part["score"], scores[part["vec_id"]])
        found += len(set(part["vec_id"]) & set(np.argsort(-scores)[:10]))
    assert len(units) == 3000 and found >= 0.9 * 1500
    few = nearest.nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert len(few) == 4
    assert nearest.nearest_neighbours(table.where("vec_id >= 9000"), F.col("vec_id") > 0).count() == 0


def test_neighbours_by_inner_product_among_vectors_of_uneven_length(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 48)) * np.exp(draw.normal(0, 0.5, size=(4000, 1)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    found = 0
    for q, part in got.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        found += len(set(part["vec_id"]) & set(np.argsort(-scores)[:20]))
    assert len(got) == 4000 and found >= 0.9 * 4000


def test_the_most_frequent_vector_length_is_indexed(spark):
    rows = [(i, [1.0, float(i), 2.0]) for i in range(40)]
    ids = spark.range(40, 400).orderBy(F.xxhash64("id", F.lit(nearest.PermutationIndexConfig().seed))).limit(3).collect()
    table = spark.createDataFrame(rows + [(r.id, [1.0, 2.0]) for r in ids], "vec_id long, embedding array<double>")
    first = table.orderBy(F.xxhash64("vec_id", F.lit(nearest.PermutationIndexConfig().seed))).first()
    assert len(first.embedding) == 2  # a stray vector is drawn first
    got = nearest.nearest_neighbours(table, F.lit(True), k=5).toPandas()
    assert set(got["query_id"]) == set(range(40)) and len(got) == 200 and got["vec_id"].max() < 40


def test_patterns_and_field_find_personal_data(documents):
    # all names, numbers and addresses here are made up for the test
    text = (
        "write to jan.roe77@mail.example or a@b, ip 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111, "
        "call +91 98765-43210 today. later: jan.roe77 said 98765 43210 is right, 12345 is not."
    )
    docs = documents([text, None, "", "nothing here", "1" * 3000, "@" * 3000])
    field = personal_data.train(docs)
    found = docs.select("doc_id", personal_data.find_personal_data("text", field).alias("p")).select("doc_id", "p.*").collect()
    spans = {r.doc_id: [s.split(":") for s in r.spans.split(",") if s] for r in found}
    read = [(kind, text[int(a) : int(b)]) for kind, a, b in spans[0]]
    assert read[:4] == [
        ("email", "jan.roe77@mail.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+91 98765-43210")
    ]
    assert ("email", "jan.roe77") in read and ("phone", "98765 43210") in read and len(read) == 6
    assert not any(spans[i] for i in range(1, 6))


def test_the_field_reads_every_document(documents):
    # all names, numbers and addresses here are made up for the test
    known = [f"please call +1 555 {i:03} 9{i:03} or pay for order {i:03}5550{i:03}" for i in range(100)]
    asked = ["please call 555 010 4321 now", "the order 5550104321 now", "mary-ann and ann wrote from mary-ann@mail.example", "pay 4111 1111 1111 1112"]
    docs = documents(known + asked)
    field = personal_data.train(docs)
    found = docs.where("doc_id >= 100").select("doc_id", personal_data.find_personal_data("text", field).alias("p")).collect()
    spans = {r.doc_id - 100: r.p.spans for r in found}
    assert spans == {0: "phone:12:24", 1: "", 2: "email:0:8,email:28:49", 3: ""}


WORDS = {"en": "the of and that which with from have", "de": "der und nicht ein schon wird auch sich", "fr": "les des une dans pour avec sont était"}


def _sentence(lang, seed):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=30))


def test_language_of_held_out_texts(documents):
    langs = [lang for lang in WORDS for _ in range(40)]
    docs = documents([_sentence(lang, i) for i, lang in enumerate(langs)], langs)
    model = language.train(docs.where("doc_id % 2 = 0"))
    named = docs.where("doc_id % 2 = 1").select("lang", language.identify_language("text", model).alias("p")).collect()
    assert all(r.lang == r.p.lang_pred and 0 <= r.p.score <= 1 for r in named)
    odd = documents([None, "", "12 34 !?"]).select(language.identify_language("text", model).alias("p")).collect()
    assert [r.p.lang_pred for r in odd] == ["und"] * 3
    assert language.train(docs.where("false")).languages == []


def test_only_letters_of_any_script_have_a_language(documents):
    model = language.train(documents([_sentence("en", 1), "山水花鳥風月 " * 9, "😀🎉 ！？"], ["en", "zh", "xx"]))
    assert model.languages == ["en", "zh"]
    texts = ["😀🎉🐦", "！？。、「」", "１２３", "\U0010ffff", "花鳥風月山水"]
    named = documents(texts).select(language.identify_language("text", model).alias("p")).collect()
    assert [r.p.lang_pred for r in named] == ["und"] * 4 + ["zh"]
    assert [r.p.score for r in named[:4]] == [0.0] * 4


def test_phrase_counts_follow_the_text():
    steps = language.factor_automaton(np.array([1, 2, 1, 3], np.uint8))
    columns = np.array([[1, 3], [2, 1], [3, 0]], np.uint8)  # "1 2 3" is 12|3, "3 1" is 3|1
    assert language.phrase_counts(columns, np.array([3, 2]), steps).tolist() == [2, 2]


def test_toxicity_separates_held_out_texts(documents):
    draw = random.Random(8)
    texts, toxic = [], []
    for i in range(600):
        words = draw.choices([f"w{k}" for k in range(300)], k=60)
        toxic.append(i % 3 == 0)
        if toxic[-1]:
            words[draw.randrange(60)] = draw.choice(["insulta", "insultb"])  # made-up insults
        texts.append(" ".join(words))
    docs = documents(texts).withColumn("label", F.element_at(F.lit([int(t) for t in toxic]), F.col("doc_id").cast("int") + 1))
    weights = toxicity.train(docs.where("doc_id < 400"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity_score("text", weights).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == toxic[i] for i in range(400, 600))
    assert 0 <= documents([None]).select(toxicity.toxicity_score("text", weights).alias("s")).first().s < 0.7
    none = toxicity.train(docs.where("false"))
    assert documents(["x"]).select(toxicity.toxicity_score("text", none).alias("s")).first().s == 0


def test_backoff_scores_match_counting(documents):
    texts = ["the cat sat on the mat", "The cat sat on a hat", "the dog", "zebra", None, "", "the cat sat on the mat"]
    words = [re.findall("[a-z]+", (t or "").lower()) for t in texts]
    counts = [[Counter(zip(*[w[k:] for k in range(n)], strict=False)) for n in (1, 2, 3)] for w in words]
    total = sum(map(len, words))
    got = {r.doc_id: r for r in language_model.backoff_scores(documents(texts)).collect()}
    for i, own in enumerate(words):
        def others(gram, i=i):
            return sum(c[len(gram) - 1][gram] for j, c in enumerate(counts) if j != i)

        score = 0.0
        for k in range(len(own)):
            for n in (3, 2, 1):
                gram = tuple(own[max(0, k - n + 1) : k + 1])
                if len(gram) == n > 1 and others(gram):
                    score += math.log(0.4 ** (3 - n) * others(gram) / others(gram[:-1]))
                    break
                if n == 1:
                    score += math.log(0.16 * max(others(gram), 0.4) / (total - len(own)))
        assert got[i].n_words == len(own) and got[i].log_score == pytest.approx(score)
    assert got[4].mean_log_score is None
    assert language_model.backoff_scores(documents(texts).where("false")).count() == 0


def test_texts_without_words_have_no_score(documents):
    got = language_model.backoff_scores(documents([None, "", " .,"])).collect()
    assert sorted((r.doc_id, r.n_words, r.mean_log_score) for r in got) == [(0, 0, None), (1, 0, None), (2, 0, None)]


def test_personal_data_is_counted_by_kind(documents, tmp_path):
    """The addresses and numbers are made up for the test."""
    texts = ["a@example.org and b@example.org at 10.0.0.1", "+1 555 010 9999, card 4111 1111 1111 1111", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    got = queries.personal_data_spans(documents(texts).sparkSession, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got] == [(2, 1, 0, 0), (0, 0, 1, 1), (0, 0, 0, 0)]
