"""Words one letter apart, against comparing every two words. All texts are made up for the test."""

import random
import re
import zlib
from collections import Counter

from marshcount.llm import spelling as S


def _words(docs):
    found = Counter()
    for i, text in enumerate(docs):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            digest = zlib.crc32(f"{i}:{word}".encode())
            if digest % 31 == 0:
                word = word[: digest % len(word)] + word[digest % len(word) + 1 :]
            found[word] += len(word) >= 7
    return {w: n for w, n in found.items() if n >= 2}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cut = [b[:i] + b[i + 1 :] for i in range(len(b))]
    return a in cut if len(a) < len(b) else a != b and any(a[:i] + a[i + 1 :] == c for i, c in enumerate(cut))


def _expected(docs):
    uses = _words(docs)
    near = {w: [v for v in uses if _one_edit(w, v)] for w in uses}
    best = {w: min(near[w], key=lambda v: (-uses[v], v), default=None) for w in uses}
    form = {w: v if v and uses[v] >= 10 * uses[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (uses[w], len(near[w]), form[w], uses.get(form[w]), root(w)) for w in uses}


def _found(df):
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


def test_variants_equal_comparing_all_words(spark, documents):
    rng = random.Random(3)
    texts = [None, "", "  ", "short words only", "x" * 5000]
    base = ["".join(rng.choices("abÀé", k=rng.randint(7, 9))) for _ in range(40)]
    texts += [" ".join(rng.choices(base, k=60)).title() for _ in range(60)]
    # a chain of forms: each word ten times as frequent as the one before
    texts += ["wetland9 " * 2 + "wetlandt " * 2 + "wetlands " * 25 + "wetlandy," * 260 + "wxtlandy " * 2700]
    expected = _expected(texts)
    assert any(form and root != form for _, _, form, _, root in expected.values())
    assert _found(S.spelling_forms(documents(texts))) == expected


def test_split_blocks_lose_no_pair(spark, documents, monkeypatch):
    monkeypatch.setattr(S, "BLOCK_WORDS", 3)
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("ab", k=8)) for _ in range(400)) for _ in range(3)]
    assert _found(S.spelling_forms(documents(texts))) == _expected(texts)


def test_no_words_give_no_rows(documents):
    assert S.spelling_forms(documents([None, "", "few words"])).isEmpty()
    assert S.spelling_forms(documents(["once"]).limit(0)).isEmpty()
