"""Exact copies, near copies and repeated passages against plain Python on small made-up texts."""

import hashlib
import random
import re

from marshcount.llm import near_duplicates
from marshcount.llm.components import connected_components
from marshcount.llm.exact_dedup import ambiguous_chunk_ids, content_chunks, exact_duplicates
from marshcount.llm.near_duplicates import near_duplicate_groups
from marshcount.llm.repeated_text import remove_repeated_text

ODD = [None, "", " \t\n", "one", "One", "a b c d", "a  b\nc d", "é" * 300, "x" * 5000, "x" * 5000]


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def edited(text, seed, changes):
    words, draw = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = "changed"
    return " ".join(words)


def test_chunks_join_to_the_text(documents):
    texts = [prose(1, 900).replace("a ", ". "), "x" * 9000, "\n\n", "äöü🙂" * 900]
    rows = documents(texts).select("text", content_chunks("text").alias("c")).collect()
    assert all("".join(r.c) == r.text for r in rows) and max(len(r.c) for r in rows) > 2


def test_exact_duplicates_keep_the_largest_id(documents):
    texts = [*ODD, prose(2, 2000), prose(2, 2000), prose(2, 2000) + " "]
    got = {r.doc_id: r for r in exact_duplicates(documents(texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    for i, text in enumerate(texts):
        same = groups[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_duplicates(documents(texts).where("false")).count() == 0


def test_an_identifier_of_two_chunks_is_reported(spark):
    recipes = spark.createDataFrame(
        [([1, 2], [b"a", b"b"]), ([1, 3], [b"a", b"c"]), ([2], [b"other"])], "chunk_ids array<long>, digests array<binary>"
    )
    assert [r.chunk_id for r in ambiguous_chunk_ids(recipes).collect()] == [2]


def brute_force_groups(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_match_all_pairs(documents):
    texts = list(ODD)
    for seed, words in enumerate([8, 20, 60, 200, 700, 2500]):
        base = prose(seed, words)
        texts += [edited(base, k, k * words // 60) for k in range(6)] + [base.upper(), base + " " + prose(99, words // 4)]
    passage = prose(1000, 60)
    texts += [f"{prose(2000 + i, 15)} {passage} {prose(3000 + i, 15)}" for i in range(40)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    assert got == brute_force_groups(texts)
    assert near_duplicate_groups(documents(texts).where("false")).count() == 0


def test_a_large_family_is_linked_through_its_original(documents):
    """Each made-up copy is close to the original alone: any two copies differ in too many shingles."""
    original = prose(7, 600)
    texts = [edited(original, 100 + k, 15) for k in range(150)]
    texts.insert(90, original)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    want = brute_force_groups(texts)
    assert got == want and len({group for _, group in want.values()}) < 5
    assert len({group for _, group in brute_force_groups([t for t in texts if t != original]).values()}) > 50


def test_a_large_family_without_its_original_keeps_every_link(documents, monkeypatch):
    """Made-up copies around the threshold: some pairs are linked, most are not, and all share signatures."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 9_000)
    original = prose(8, 600)
    texts = [edited(original, 500 + k, 8 + k % 5) for k in range(90)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents(texts)).collect()}
    want = brute_force_groups(texts)
    assert got == want and 2 < len({group for _, group in want.values()}) < 90


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def brute_force_removal(texts, length=100):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - length + 1):
            if data[p : p + length] in seen:
                gone[p : p + length] = [True] * length
            seen.add(data[p : p + length])
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_text_matches_all_positions(documents):
    base = prose(5, 120)
    texts = [*ODD, base, base[50:151], base[50:149], base[:130] + "é" + base[130:260], base[30:400] + base[30:400], "ab" * 200, base]
    got = {r.doc_id: tuple(r)[1:] for r in remove_repeated_text(documents(texts)).collect()}
    assert got == brute_force_removal(texts)
    assert remove_repeated_text(documents(texts).where("false")).count() == 0


def test_a_text_without_an_id_stays_whole(spark):
    text = prose(6, 60)
    docs = spark.createDataFrame([(None, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_text(docs).collect())
    assert got == [(0, 0), (0, 0), (1, 0), (2, len(text))]
