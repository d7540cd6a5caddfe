"""Token ids of whole texts under a byte-level vocabulary.

Such a vocabulary splits a text before every space that a visible character follows, and merges
bytes only inside what lies between.  So each distinct word is encoded once and then looked up.
"""

from __future__ import annotations

import json
import re

import numpy as np

CACHE_WORDS = 1_000_000
#: How byte-level vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=-@\[-`{-~]*)")


def _byte_characters() -> dict[str, int]:
    """The visible character that stands for each byte in vocabulary files: itself where printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts exactly as the vocabulary's own tokenizer does, without special tokens of its own."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self._whole = Tokenizer.from_file(path)
        self._special = [token.content for token in self._whole.get_added_tokens_decoder().values()]
        byte_of = _byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self._special}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids do not follow the order of merges")
        self._encode = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.dtype = np.dtype("<u2" if max(ranks.values()) < 1 << 16 else "<u4")
        self._opens = np.zeros(max(ranks.values()) + 1, bool)
        self._opens[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
        self._known: dict[str, bytes] = {}  # of words after a space
        self._bare: dict[str, bytes] = {"": b""}  # of what starts a text, and of marks after a word

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), self.dtype).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Words of letters, encoded as one text and cut where a token opens with a space."""
        ids = np.array(self._encode(" " + " ".join(words)), self.dtype)
        cuts = (self.dtype.itemsize * np.append(np.flatnonzero(self._opens[ids]), len(ids))).tolist()
        data = ids.tobytes()
        self._known.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))

    def _learn(self, parts: set[str]) -> None:
        known, bare = self._known, self._bare
        simple = {part: m.groups() for part in parts if (m := _WORD_AND_MARKS.fullmatch(part))}
        words = [w for w in {w for w, _ in simple.values()} if w not in known]
        for i in range(0, len(words), 2000):
            self._learn_words(words[i : i + 2000])
        for part, (word, marks) in simple.items():
            if marks not in bare:
                bare[marks] = self._ids(marks)
            known[part] = known[word] + bare[marks]
        for part in parts - simple.keys():
            known[part] = self._ids(" " + part)

    def _parts(self, text: str) -> list[str]:
        """The text cut at each space that a visible character follows; other white space stays with what precedes it."""
        out = [""]
        for i, part in enumerate(text.split(" ")):
            if i and part and not part[0].isspace():
                out.append(part)
            else:
                out[-1] += " " * (i > 0) + part
        return out

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned numbers of type ``dtype``.

        The first ``CACHE_WORDS`` words met are remembered.
        """
        known, bare = self._known, self._bare
        full = len(known) > CACHE_WORDS
        rows = [None if any(s in t for s in self._special) else t.split(" ") for t in texts]
        found = [[] if row is None else list(map(known.get, row[1:])) for row in rows]
        gaps: dict[int, list[int]] = {}
        missing: set[str] = set()
        for i, ids in enumerate(found):
            if all(ids):
                continue
            at = [j for j, x in enumerate(ids) if x is None]
            if any(not rows[i][j + 1][:1].strip() for j in at):
                rows[i] = self._parts(texts[i])
                ids = found[i] = list(map(known.get, rows[i][1:]))
                at = [j for j, x in enumerate(ids) if x is None]
            gaps[i] = at
            missing.update([rows[i][j + 1] for j in at])
        self._learn(missing)
        for i, at in gaps.items():
            row, ids = rows[i], found[i]
            for j in at:
                ids[j] = known[row[j + 1]]
        out = []
        for text, row, ids in zip(texts, rows, found, strict=True):
            if row is None:
                out.append(np.array(self._whole.encode(text, add_special_tokens=False).ids, self.dtype).tobytes())
            else:
                first = bare[row[0]] if row[0] in bare else self._ids(row[0])
                out.append(first + b"".join(ids))
        if full:  # the words met first, and so the frequent ones, stay
            for part in missing:
                known.pop(part, None)
        if len(bare) > CACHE_WORDS // 10:
            bare.clear()
            bare[""] = b""
        return out
