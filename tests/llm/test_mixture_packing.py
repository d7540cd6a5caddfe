"""Sequences that hold every source in proportion. All texts are made up for the test."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marshcount.llm.byte_tokens import ByteTokenizer
from marshcount.llm.mixture_packing import Schedule, pack_to_mixture

AWKWARD = [*"ab stlI.,<|>İéß÷×²Ⅷ١_-9\n\t\r\x1c\x85中👍", "  ", " don't", "'ll", " word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _plain_ids(path, texts):
    from tokenizers import Tokenizer

    return [np.array(e.ids, "<u4") for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_cached_words_give_the_tokenizers_own_ids(vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(AWKWARD, k=rng.randint(0, 25))) for _ in range(5000)]
    tokenizer = ByteTokenizer(vocabulary)
    found = tokenizer(texts[:2500]) + tokenizer(texts[2500:])
    assert all(np.array_equal(np.frombuffer(a, tokenizer.dtype), b) for a, b in zip(found, _plain_ids(vocabulary, texts), strict=True))


@settings(max_examples=60, deadline=None)
@given(
    docs=st.lists(st.tuples(st.integers(0, 4), st.sampled_from([1, 2, 30, 700])), min_size=1, max_size=40),
    shares=st.none() | st.lists(st.integers(1, 9), min_size=5, max_size=5),
)
def test_every_token_has_one_place_and_sequences_are_full(docs, shares):
    totals, placed = [0] * 5, []
    for queue, length in docs:
        placed.append((totals[queue], length, queue))
        totals[queue] += length
    first, length, queue = (np.array(c) for c in zip(*placed))
    doc, start, size, sequence, offset = Schedule.of(totals, shares or totals, 64).cuts(first, length, queue)
    tokens, places = defaultdict(list), defaultdict(list)
    for d, a, n, s, o in zip(doc.tolist(), start.tolist(), size.tolist(), sequence.tolist(), offset.tolist(), strict=True):
        tokens[d] += range(a, a + n)
        places[s] += range(o, o + n)
    assert all(tokens[d] == list(range(n)) for d, (_, n, _) in enumerate(placed))
    fills = [len(p) for p in places.values()]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert fills.count(64) == sum(totals) // 64 and all(n & (n - 1) == 0 for n in fills)


def test_queues_are_served_in_proportion_far_into_a_large_corpus():
    """Beyond 2**53, where products of counts no longer fit 64 bits, shares are still right to a token."""
    totals = [6 * 10**12 + 1, 3 * 10**12 + 5, 10**12 + 7]
    plan = Schedule.of(totals, totals, 1024)
    at = np.full(3, plan.sequences // 2)
    exact = [int(at[0]) * 1024 * t / sum(totals) for t in totals]
    assert np.abs(plan.taken(at, np.arange(3)) - exact).max() < 1.01
    assert (plan.taken(np.full(3, plan.sequences), np.arange(3)) == totals).all()


def _pieces(df):
    return [r.asDict() for r in df.collect()]


def test_documents_come_back_whole_and_windows_keep_the_target(documents, vocabulary):
    rng = random.Random(2)
    texts = [None, "", "one", "one", *[" ".join(rng.choices(["reed", "heron", "mudflat,"], k=rng.randint(1, 900))) for _ in range(80)]]
    sources = [None, *["web" if i % 3 else "books" for i in range(len(texts) - 1)]]
    docs = documents(texts, sources=sources).repartition(5)
    ids = [np.append(x, np.uint32(0)) for x in _plain_ids(vocabulary, [t or "" for t in texts])]
    for targets in (None, {"books": 0.5}):
        pieces = _pieces(pack_to_mixture(docs, vocabulary, targets, size=512))
        by_doc, by_sequence = defaultdict(int), defaultdict(lambda: defaultdict(int))
        for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
            own = ids[p["doc_id"]]
            assert p["start"] == by_doc[p["doc_id"]] and p["doc_tokens"] == len(own)
            assert p["ids_crc32"] == zlib.crc32(own[p["start"] : p["start"] + p["length"]].astype("<u4").tobytes())
            by_doc[p["doc_id"]] += p["length"]
            by_sequence[p["sequence_id"]][sources[p["doc_id"]]] += p["length"]
        assert by_doc == {i: len(x) for i, x in enumerate(ids)}
        books = sum(len(x) for x, s in zip(ids, sources, strict=True) if s == "books")
        share = 0.5 if targets else books / sum(map(len, ids))
        assert all(abs(by_sequence[s]["books"] - 512 * share) <= 4 for s in range(10))


def test_an_empty_table_gives_no_pieces(documents, vocabulary):
    assert pack_to_mixture(documents(["a"]).limit(0), vocabulary).isEmpty()
